from collections import Counter

import numpy as np
import pytest

from sunledger.errors import MissingInputError
from sunledger.llm.token_shards import TokenShards, write_shards
from sunledger.llm.wavelet import WaveletMatrix
from tests.llm.corpora import sort_by_id, make_edge_case_rows, generate_text, table


@pytest.mark.parametrize(
    "length, alphabet",
    [(1, 1), (512, 2), (513, 3), (5000, 256), (5000, 257), (200_000, 70_000)],
)
def test_wavelet_matrix_queries_match_numpy(length, alphabet):
    rng = np.random.default_rng(length)
    ids = rng.integers(0, alphabet, length).astype(np.uint32)
    matrix = WaveletMatrix.of(ids)
    positions = rng.integers(0, length, 500)
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(positions), ids[positions])
    for token in [*ids[positions[:10]], alphabet]:
        start, stop = sorted(rng.integers(0, length + 1, 2))
        assert matrix.count(token, start, stop) == np.count_nonzero(
            ids[start:stop] == token
        )
        assert np.array_equal(matrix.occurrences(token), np.flatnonzero(ids == token))


def test_shards_round_trip_count_and_locate_tokens(spark, tmp_path, encode, many_tasks):
    rows = [(i, generate_text(i, 5 * i)) for i in range(40)] + make_edge_case_rows()
    shards = write_shards(
        table(spark, rows), str(tmp_path / "shards"), end_id=0, shard_tokens=2000
    )
    documents = sorted(shards.documents().collect(), key=lambda row: row.start)
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in documents]
    stream = np.concatenate(ids)

    assert [row.doc_id for row in documents] == [
        doc_id for doc_id, _ in sort_by_id(rows)
    ]
    expected = Counter((doc_id, *encode(text), 0) for doc_id, text in rows)
    assert (
        Counter((row.doc_id, *doc_tokens) for row, doc_tokens in zip(documents, ids))
        == expected
    )
    assert [*(row.start for row in documents), shards.n_tokens] == np.cumsum(
        [0, *map(len, ids)]
    ).tolist()
    assert len(list((tmp_path / "shards").glob("*.parquet"))) > 8

    token = int(stream[1500])
    assert sorted(shards.tokens(1000, 7000).collect()) == list(
        enumerate(stream[1000:7000], 1000)
    )
    counts = dict(shards.counts([0, token, 10**6], 1000, 7000).collect())
    assert counts == {
        token_id: np.count_nonzero(stream[1000:7000] == token_id)
        for token_id in [0, token, 10**6]
    }
    expected_occurrences = [
        (row.start + offset, row.doc_id, offset)
        for row, doc_tokens in zip(documents, ids)
        for offset in np.flatnonzero(np.array(doc_tokens) == token)
    ]
    assert sorted(shards.occurrences(token).collect()) == expected_occurrences


def test_empty_input_produces_no_shards(spark, tmp_path):
    shards = write_shards(table(spark, []), str(tmp_path / "shards"), end_id=0)
    assert (shards.n_tokens, shards.documents().collect()) == (0, [])


def test_rejects_incomplete_shards(spark, tmp_path):
    with pytest.raises(MissingInputError):
        TokenShards(spark, str(tmp_path))
