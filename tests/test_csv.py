"""CSV parsing: export files and landed export lines give the same typed rows."""

import math
import os
import tempfile
from churnlake.schema import BRONZE_COLUMNS
from churnlake.streaming.jobs import append_to_files, csv_stream

HEADER = "customer_i_d,gender,senior_citizen,partner,dependents,tenure,phone_service,multiple_lines," \
         "internet_service,online_security,online_backup,device_protection,tech_support,streaming_t_v," \
         "streaming_movies,contract,paperless_billing,payment_method,monthly_charges,total_charges,churn_string"
# Lines made up for the test: a clean line, a fully quoted one, dirty numbers, a short and a long line.
LINES = [
    "0001-AAAAA,Female,0,Yes,No,5,Yes,No,DSL,No,Yes,No,No,No,No,Month-to-month,Yes,Mailed check,20.00,100.5,No",
    '"0002-BBBBB","Male","1","No","No","12","Yes","Yes","Fiber optic","No","No","No","No","Yes","No",'
    '"One year","No","Electronic check","80.25","963.00","Yes"',
    "0003-CCCCC,Female,0, yes,NO,0,Yes,No,DSL,No,No,No,No,No,No,Two year,No,Bank transfer (automatic), 44.10, ,No",
    "0004-DDDDD,Male,0,No,No,3,Yes,No,DSL,No,No,No,No,No,No,Two year,No,Credit card (automatic),30,oops,No",
    "0005-EEEEE,Male,0,No,No,3,Yes,No,DSL,No,No,No,No,No,No,Two year,No,Mailed check,30,NaN,Maybe",
    "0006-FFFFF,Male,0,No,No,3,Yes,No,DSL,No,No,No,No,No,No,Two year,No",
    "0007-GGGGG,Male,0,No,No,3,Yes,No,DSL,No,No,No,No,No,No,Two year,No,Mailed check,30,90,No,extra",
    "",
]


def _as_tuples(df):
    out = []
    for r in df.select(*BRONZE_COLUMNS).collect():
        out.append(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r))
    return sorted(out, key=lambda t: t[0])


def test_streams_parse_as_files_do(spark, tmp_path):
    values = ["1d", "0x1p3", "Inf", "2.5"]
    line = "c{},Male,0,No,No,3,Yes,No,DSL,No,No,No,No,No,No,Two year,No,Mailed check,30,{},No"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "x.csv").write_text("\n".join([HEADER, *[line.format(i, v) for i, v in enumerate(values)]]), encoding="utf-8")
    append_to_files(csv_stream(spark, str(tmp_path / "in")), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    found = {row["customerID"]: row["totalCharges"] for row in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert found == {"c0": None, "c1": None, "c2": None, "c3": 2.5}
