import random

import numpy as np
import pytest

from killfeed.llm.token_files import document_lengths


@pytest.mark.parametrize("width,separator", [(2, 50256), (2, 0x0A0A), (4, 0), (4, 10), (1, 10)])
def test_lengths_in_files_cut_anywhere(spark, tmp_path, width, separator):
    rng = random.Random(width * separator)
    tokens = [t for t in (0x0A, 0x0A0A, 0x50, 0xC4, 0xC450, 0x50C4, 1, 0, 0xBBEF, 0xBF, 7, 9) if t < 256 ** width and t != separator]
    expected = set()
    for file in range(6):
        docs = [[rng.choice(tokens) for _ in range(rng.choice([0, 1, 5, 80]))] for _ in range(200 * file)]
        if docs and file % 2:
            docs[0] = [0xBBEF % 256 ** width, *[t for t in [0xBF] if width > 1], *docs[0]]  # looks like a byte-order mark
        flat, place = [], 0
        for i, doc in enumerate(docs):
            ended = i < len(docs) - 1 or file != 3
            flat += doc + [separator] * ended
            if ended or doc:
                expected.add((f"{file}.bin", place, len(doc), ended))
            place += len(doc) + 1
        np.array(flat, f"<u{width}").tofile(tmp_path / f"{file}.bin")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = document_lengths(spark, str(tmp_path), separator, width).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert {(r.file.rsplit("/", 1)[1], *r[1:]) for r in got} == expected and len(got) == len(expected)
