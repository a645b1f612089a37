import os

import numpy as np
import pytest
import tiktoken
from made_up import ODD, documents, sentence

from churnlake.llm.token_counts import PATTERN, TOKEN, byte_pair_ranks, count_tokens, end_of_document, write_token_files


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
def test_counts_do_not_depend_on_blocks(spark, tmp_path, block):
    lengths = [[5, 0, 0, 12, 1], [], [30], [0]]
    files = []
    for number, documents_ in enumerate(lengths):
        path = tmp_path / f"{number}.bin"
        tokens = [t for n in documents_ for t in [*range(1, n + 1), 0]] + [9, 9]  # ends in an open document
        path.write_bytes(np.array(tokens, dtype=TOKEN).tobytes())
        files.append((str(path),))
    found = count_tokens(spark.createDataFrame(files, "file string"), 0, block).collect()
    assert sorted((r.file, r.document, r.n_tokens) for r in found) == [
        (files[f][0], d, n) for f, ns in enumerate(lengths) for d, n in enumerate(ns)]


def test_counts_match_the_tokenizer(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as source:
        ranks = byte_pair_ranks(source.read())
    encoding = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*ODD[:4], "x" * 3000, "has <|endoftext|> inside", *(sentence(i) for i in range(20))]
    written = write_token_files(documents(spark, texts).repartition(3), ranks)
    counts = count_tokens(written, end_of_document(ranks), 500)
    found = {r.doc_id: r.n_tokens for r in written.join(counts, ["file", "document"]).collect()}
    assert found == {i: len(encoding.encode_ordinary(t or "")) for i, t in enumerate(texts)}
    assert count_tokens(write_token_files(documents(spark, []), ranks), 0).count() == 0


def test_counts_gather_no_rows_of_documents(spark, tmp_path):
    path = tmp_path / "tokens.bin"
    path.write_bytes(np.array([5, 0] * 3, dtype=TOKEN).tobytes())
    found = count_tokens(spark.createDataFrame([(str(path),)], "file string"), 0, 4)
    assert found.count() == 3
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
