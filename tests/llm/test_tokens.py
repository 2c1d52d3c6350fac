import base64
import os
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from riskpanel.llm.byte_pairs import PIECE, byte_pairs, encode_round_trip
from riskpanel.llm.packing import balanced_pack, capacities, pack_documents
from riskpanel.llm.token_counts import count_tokens, read_cache
from riskpanel.llm.token_files import read_token_files, token_index, write_token_files
from riskpanel.llm.tokens import word_encoder

DOCS = "doc_id long, text string, n_tokens string, content string"


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    # Extra columns carry names that the operators also use.
    return spark.createDataFrame([(i * 3, t, "x", None) for i, t in enumerate(odd_texts)], DOCS).repartition(3)


def library_ids(path, texts):
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_by_word_are_those_of_whole_texts(tokenizer_dir, odd_texts, name):
    path = os.path.join(tokenizer_dir, name)
    ids, bounds = word_encoder(path).ids(pa.array(odd_texts, pa.string()))
    want = library_ids(path, odd_texts)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == want
    assert word_encoder(path).counts(pa.array(odd_texts, pa.string())).tolist() == list(map(len, want))


def test_counts_come_from_the_cache_once_stored(spark, docs, tokenizer_dir, odd_texts, tmp_path):
    path, cache = os.path.join(tokenizer_dir, "byte_bpe_50k.json"), str(tmp_path / "cache")
    want = {i * 3: (len((t or "").encode()), len(ids)) for i, (t, ids) in enumerate(zip(odd_texts, library_ids(path, odd_texts)))}
    counted = count_tokens(docs, path, cache)
    assert set(counted.columns) == {"doc_id", "text", "content", "n_bytes", "n_tokens"}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in counted.collect()} == want
    stored = read_cache(spark, cache).count()
    assert stored == len({t or "" for t in odd_texts})
    assert count_tokens(docs, path, cache).count() == len(odd_texts)
    assert read_cache(spark, cache).count() == stored
    assert count_tokens(docs.limit(0), path, str(tmp_path / "none")).count() == 0


def test_long_pieces_match_the_library(tokenizer_dir):
    import tiktoken

    path = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    vocabulary, draw = byte_pairs(path), np.random.default_rng(3)
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=PIECE, mergeable_ranks=ranks, special_tokens={})
    letters = ["".join(draw.choice(list("etaoinshrdlucm")[:kinds], size)) for kinds, size in [(1, 999), (2, 3_000), (3, 257), (14, 5_000), (14, 1_000_000)]]
    for text in [*letters, "-" * 1_025, "ab" * 700, "the" * 40_000]:
        assert vocabulary.pieces([text.encode()])[0].tolist() == library.encode_ordinary(text)


def test_byte_pairs_match_the_library_and_decode_to_the_text(docs, tokenizer_dir, odd_texts):
    import tiktoken

    path = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=PIECE, mergeable_ranks=ranks, special_tokens={})
    want = {}
    for i, text in enumerate(odd_texts):
        ids = library.encode_ordinary(text or "")
        want[i * 3] = (len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256((text or "").encode()).hexdigest())
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in encode_round_trip(docs, path).collect()} == want
    assert encode_round_trip(docs.limit(0), path).count() == 0


def test_sequences_hold_every_id_once_without_gaps(docs, tokenizer_dir, odd_texts):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    pieces = pack_documents(docs, path, end_id=1).toPandas()
    for i, ids in enumerate(library_ids(path, odd_texts)):
        own = pieces[pieces.doc_id == i * 3].sort_values("start")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*ids, 1]
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
        assert (own.doc_tokens == len(ids) + 1).all()
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist()
        assert own.length.sum() == 2048 or own.length.sum().bit_count() == 1
    assert pack_documents(docs.limit(0), path, end_id=1).count() == 0


def test_sequence_costs_are_even():
    sizes = np.random.default_rng(1).integers(1, 900, 4000).tolist()
    cost = np.zeros(len(capacities(sum(sizes), 2048)))
    for _, _, taken, sequence, _ in balanced_pack(sizes, 2048):
        cost[sequence] += taken / 2048 * (1 + taken / 2048)
    in_order = np.add.reduceat([s / 2048 * (1 + s / 2048) for s in sizes], np.flatnonzero(np.diff(np.cumsum(sizes) // 2048, prepend=-1)))
    full = cost[: sum(sizes) // 2048]
    assert full.std() < in_order.std() / 2
    assert capacities(5000, 2048) == [2048, 2048, 512, 256, 128, 8]


def test_token_files_give_back_the_stream(spark, docs, tokenizer_dir, odd_texts, tmp_path):
    path, folder = os.path.join(tokenizer_dir, "byte_bpe_50k.json"), str(tmp_path / "files")
    write_token_files(docs, path, 0, folder)
    start, want = 0, []
    for i, ids in enumerate(library_ids(path, odd_texts)):
        want.append((i * 3, start, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4").tobytes())))
        start += len(ids) + 1
    assert sorted(map(tuple, token_index(read_token_files(spark, folder)).collect())) == want
    write_token_files(docs.limit(0), path, 0, str(tmp_path / "empty"))
    assert token_index(spark.createDataFrame([], "doc_id long, ids array<int>, n_tokens long, part int")).count() == 0
