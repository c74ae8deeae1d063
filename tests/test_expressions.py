from collections import defaultdict

import pytest
from termsift.plans import folder as fq
from tests import brute


def plain_phrases(docs, share=100):
    """Count all runs of each length, then leave out those inside a common longer one."""
    lines = {doc: [brute.tokenize_line(line) for line in held] for doc, held in docs.items()}
    needed, size, common = max(2, len(docs) / share), 2, {}
    while True:
        holding = defaultdict(set)
        for doc, held in lines.items():
            for tokens in held:
                for i in range(len(tokens) - size + 1):
                    holding[tuple(tokens[i : i + size])].add(doc)
        found = {run: len(of) for run, of in holding.items() if len(of) >= needed}
        for run in found:
            common.pop(run[1:], None)
            common.pop(run[:-1], None)
        if not found:
            return {(" ".join(run), len(run), n) for run, n in common.items()}
        common |= found
        size += 1


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_phrases_of_a_folder(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    rows = spark.read.parquet(f"{folder}/corpus_files.parquet").select("file_id", "file_name", "content").collect()
    got = [tuple(r) for r in fq.common_phrases(spark, folder).collect()]
    want = plain_phrases(brute.corpus(rows))
    assert want and set(got) == want and len(got) == len(want)
