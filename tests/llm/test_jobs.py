"""Test the jobs' derived columns against pure-Python references on edge-case rows. All data is synthetic."""

from __future__ import annotations

import hashlib
import struct
import zlib

import pytest
import xxhash
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, lower_ascii, prose, reference_split_words
from tests.support import assert_rows, make_df
from tillwatch.llm import jobs
from tillwatch.llm.tokenizer import default_tokenizer_path

NOTICE = prose("notice", 30)
PII_TEXT = "é🚉 ann@example.org, 192.0.2.7 or +1 (555) 010-0199; pay 4111 1111 1111 1111 then ring (555) 010-0123"
TEXTS = dict(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            *(f"{prose(i, 4 if i < 2 else 90)}\n{NOTICE}" for i in range(12)),
        ],
        -4,
    )
)
TEXTS[99] = PII_TEXT


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    docs = make_df(
        spark,
        "doc_id long, text string, source string",
        *((*row, None) for row in TEXTS.items()),
    )
    docs.coalesce(2).write.parquet(f"{path}/documents.parquet")
    docs.selectExpr("doc_id", "0 AS toxic").coalesce(1).write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_keeps_documents_unless_short_repetitive_or_heavily_stripped(spark, folder):
    expected = [
        (doc_id, len(reference_split_words(text)) == 120)
        for doc_id, text in TEXTS.items()
    ]
    assert_rows(jobs.line_frequency(spark, folder).select("doc_id", "kept"), expected)


def test_fingerprints_match_reference_simhash_as_16_hex_digits(spark, folder):
    def reference_simhash(text: str | None) -> str:
        words = reference_split_words(lower_ascii(text))
        shingles = [
            " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
        ]
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        return f"{sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)):016x}"

    expected = [(doc_id, reference_simhash(text)) for doc_id, text in TEXTS.items()]
    assert_rows(
        jobs.simhash_groups(spark, folder).select("doc_id", "fingerprint"), expected
    )


@pytest.mark.parametrize(
    ("job", "folds", "fold"),
    [(jobs.trigram_scores, 7, 2), (jobs.toxicity_scores, 5, 0)],
)
def test_holdout_split_uses_crc32_of_doc_id(spark, folder, job, folds, fold):
    expected = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % folds == fold) for doc_id in TEXTS
    ]
    assert_rows(job(spark, folder).select("doc_id", "held_out"), expected)


def test_piece_checksum_matches_crc32_of_token_ids(spark, folder):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = []
    for doc_id, text in TEXTS.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for end in range(len(ids), 0, -1024):
            piece = ids[max(end - 1024, 0) : end]
            expected.append(
                (
                    doc_id,
                    end - len(piece),
                    zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)),
                )
            )
    assert_rows(
        jobs.packed_pieces(spark, folder).select("doc_id", "start", "ids_crc32"),
        expected,
    )


def test_rule_based_pii_spans_are_counted_and_hashed_but_model_spans_only_listed(
    spark, folder
):
    rule_spans = "email:3:18,ip:20:29,phone:33:50,card:56:75"
    empty_digest, digest = (
        hashlib.sha256(spans.encode()).hexdigest() for spans in ("", rule_spans)
    )
    expected = [
        (doc_id, 0, 0, 0, 0, empty_digest, "") for doc_id in TEXTS if doc_id != 99
    ]
    assert_rows(
        jobs.personal_data(spark, folder),
        [*expected, (99, 1, 1, 1, 1, digest, f"{rule_spans},phone:86:100")],
    )
