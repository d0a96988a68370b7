import hashlib
import random
import string
from collections import Counter

import pytest

from balcao.llm import bpe
from balcao.llm.queries import token_round_trip
from balcao.llm.vocabulary import load_ranks
from tests.llm.support import (
    make_edge_case_rows,
    create_documents_df,
    read_sample_table,
    create_df_with_conflicting_columns,
)
from tests.support.frames import (
    collect_multiset,
    create_df,
    collect_by_key,
    get_physical_plan,
)


def test_encode_matches_tiktoken_and_round_trips(spark, ranks, library):
    rng = random.Random(0)
    alphabets = [
        "ab",
        "acgt",
        " \n\t \x1c\x85a",
        "=-*.",
        "01 9",
        "étions' ",
        "漢字😀я",
        "aeinrst",
    ]
    texts = [
        "".join(rng.choices(a, k=n)) for a in alphabets for n in (5, 47, 48, 49, 700)
    ]
    texts += [
        "".join(chr(rng.randrange(0x800)) for _ in range(500)),
        "a" * 47,
        "a" * 1001,
    ]
    texts.append("".join(rng.choices(string.ascii_lowercase, k=100_000)))
    rows = [
        *enumerate(texts, 100),
        *make_edge_case_rows("I'll say it's 12,345.6%  DON'T\r\n\r\n"),
    ]

    encoded_df = bpe.encode(
        create_df_with_conflicting_columns(spark, rows).coalesce(2),
        ranks,
        round_trip=True,
    )
    actual = Counter(
        (row.doc_id, tuple(row.ids), bytes(row.decoded)) for row in encoded_df.collect()
    )
    assert actual == Counter(
        (doc_id, tuple(library.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    )
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_leftmost_pair_is_merged_first_on_rank_tie(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"aa": 257,
        b"ab": 258,
    }
    encoded_df = bpe.encode(
        create_documents_df(spark, ["aaa", "abc", "aab"]).coalesce(1), ranks
    )
    assert collect_by_key(encoded_df, "doc_id", "ids") == {
        0: [257, 97],
        1: [97, 256],
        2: [257, 98],
    }


def test_decode_returns_null_for_invalid_token_ids(spark, ranks, library):
    id_lists = [library.encode_ordinary("olá, 😀"), [], None, [1, None], [1, 99_999]]
    ids_df = create_df(
        spark, "doc_id long, ids array<int>", enumerate(id_lists)
    ).coalesce(1)
    decoded = collect_by_key(bpe.decode(ids_df, ranks), "doc_id", "decoded")
    assert decoded == {0: "olá, 😀".encode(), 1: b"", 2: None, 3: None, 4: None}


def test_sample_corpus_digests_match_tiktoken(spark, samples, library):
    expected = Counter()
    for row in read_sample_table(samples, "documents", "sf0.001"):
        ids = library.encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(t.encode()) for t in (" ".join(map(str, ids)), row["text"])
        )
        expected[
            row["doc_id"], len(ids), *(digest.hexdigest() for digest in digests)
        ] += 1
    assert (
        collect_multiset(token_round_trip(spark, str(samples / "sf0.001"))) == expected
    )


def test_load_ranks_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="byte-level"):
        load_ranks(str(tmp_path / "ranks"))
