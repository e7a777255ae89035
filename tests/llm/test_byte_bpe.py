import base64
import os
import random
from pathlib import Path

import pytest
import tiktoken
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tarn.llm.byte_bpe import DEFAULT_RANK_FILE, OTHER_SPACES, ByteBpe, load_tokenizer
from tests.llm.corpus import (
    documents,
    generate_text,
    check_and_drop_conflicting_columns,
)
from tests.support import make_df

# The pre-tokenization regex that corresponds to the rank file.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def codec(spark):
    return ByteBpe(spark, load_tokenizer())


@pytest.fixture(scope="module")
def independent():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_token_ids_match_tiktoken_and_round_trip(
    spark, codec, independent, sample_tables
):
    rng = random.Random(1)
    fragments = [
        *OTHER_SPACES,
        *"   \n\n\t\r'''sdtA9é語😀́\0.!_",
        "ll",
        "aaaa",
        "....",
        "<|endoftext|>",
    ]
    texts = [None, "", " ", "a" * 5000, generate_text(rng, 300_000), "again", "again"]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    texts += [
        row["text"]
        for row in spark.read.parquet(f"{sample_tables}/documents.parquet").collect()
    ]
    encoded_df = codec.encode(
        documents(spark, [(None, text) for text in texts]), offsets=False, decoded=True
    )
    rows = check_and_drop_conflicting_columns(
        encoded_df.withColumn("read_back", codec.decode(F.col("token_ids")))
    ).to_pylist()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["token_ids"] == independent.encode_ordinary(row["text"] or "")
        assert row["read_back"] == row["decoded"].decode() == (row["text"] or "")


def test_offsets_cover_all_characters_overlapping_token_bytes(
    spark, codec, independent
):
    for row in codec.encode(
        documents(
            spark, enumerate(["", "naïve 😀 café", None, "語 x", "plain text", ""])
        )
    ).collect():
        byte_to_char_index = [
            index
            for index, character in enumerate(row["text"] or "")
            for _ in character.encode()
        ]
        expected = []
        for token in independent.decode_tokens_bytes(row["token_ids"]):
            expected.append(
                (byte_to_char_index[0], byte_to_char_index[len(token) - 1] + 1)
            )
            del byte_to_char_index[: len(token)]
        assert list(zip(row["token_starts"], row["token_ends"])) == expected


def test_truncated_character_decodes_to_replacement_character(
    spark, codec, independent
):
    ids = independent.encode_ordinary("a😀")
    df = make_df(spark, "ids array<int>", [(ids[:-1],), (None,), ([],)]).coalesce(1)
    assert [row[0] for row in df.select(codec.decode(F.col("ids"))).collect()] == [
        "a�",
        "",
        "",
    ]


@pytest.mark.parametrize("wrong", [None, -1, 10**6])
def test_decode_raises_on_unknown_token_id(spark, codec, wrong):
    with pytest.raises(PythonException):
        make_df(spark, "ids array<int>", [([wrong],)]).select(
            codec.decode(F.col("ids"))
        ).collect()


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_encode_handles_empty_input_and_null_text(spark, codec, rows):
    assert [
        row["token_ids"] for row in codec.encode(documents(spark, rows)).collect()
    ] == [[]] * len(rows)
