"""Test that token files contain the tokenizer's output in order and can be read using only Arrow."""

import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tagtide.llm import encoders, queries, token_files
from tagtide.llm.token_files import TokenFiles, open_sequences
from tagtide.sources.folders import Folder
from tests.llm.made_up import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, make_df, get_dataset_dir, read_table_rows

EDGE_CASE_FRAGMENTS = [
    *"aJÉßÿİΣ'.#<1 \n\xa0\x1c\u0301\u030c\u0338",
    "'s",
    "'LL",
    "word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "".join(EDGE_CASE_FRAGMENTS),
    *(generate_text(random.Random(n), n) for n in range(60)),
]


def encode_texts(tokenizer_name: str, texts: list[str | None]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(tokenizer_name))
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    return list(zip(range(len(ids)), accumulate(map(len, ids), initial=0), ids))


def write_test_token_files(
    spark,
    output_dir: str,
    docs,
    tokenizer_name: str = queries.WORD_TOKENIZER,
    **options,
) -> TokenFiles:
    return TokenFiles(Folder(spark, output_dir)).write(
        docs, queries.tokenizer_file(tokenizer_name), 2, **options
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_stored_documents_match_tokenizer_output(
    spark, small_pieces, monkeypatch, work_dir, name, by_word
):
    monkeypatch.setattr(encoders, "_MOST_REMEMBERED", 20)
    files = write_test_token_files(
        spark,
        work_dir,
        documents(spark, TEXTS),
        name,
        sequence_length=16,
        by_word=by_word,
    )
    assert_same_rows(files.documents(), encode_texts(name, TEXTS))


@pytest.fixture(scope="module")
def both_encoders() -> list[encoders.TextEncoder]:
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.WORD_TOKENIZER))
    return [
        encoder_cls(tokenizer, 2)
        for encoder_cls in (encoders.TextEncoder, encoders.WordEncoder)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=1)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_word_encoder_matches_text_encoder(both_encoders, texts):
    by_text, by_word = (
        [array.tolist() for array in encoder.encode(pa.array(texts, pa.string()))]
        for encoder in both_encoders
    )
    assert by_word == by_text


def test_sequences_are_fixed_length_and_memory_mapped_without_copying(spark, tmp_path):
    write_test_token_files(
        spark, str(tmp_path / "two words"), documents(spark, TEXTS), sequence_length=64
    )
    allocated = pa.total_allocated_bytes()
    table = pa.concat_tables(
        open_sequences(str(path))
        for path in sorted(tmp_path.glob("two words/*.arrows"))
    )
    assert pa.total_allocated_bytes() <= allocated
    assert table.schema.types[:3] == [
        pa.list_(dtype, 64) for dtype in (pa.uint16(), pa.bool_(), pa.bool_())
    ]
    ids, mask = (
        table[name].combine_chunks().flatten()
        for name in ("input_ids", "attention_mask")
    )
    assert ids.filter(mask).to_pylist() == [
        token
        for *_, tokens in encode_texts(queries.WORD_TOKENIZER, TEXTS)
        for token in tokens
    ]


def test_null_ids_sort_last_and_duplicate_rows_are_preserved(spark, work_dir):
    files = write_test_token_files(
        spark,
        work_dir,
        make_df(spark, [(None, ""), (5, None), (5, None), (-1, "")], DOCUMENT_SCHEMA),
    )
    assert_same_rows(
        files.documents(), [(-1, 0, [2]), (5, 1, [2]), (5, 2, [2]), (None, 3, [2])]
    )


def test_task_retry_overwrites_file_and_failed_attempt_leaves_it_intact(tmp_path):
    def generate_batches(should_fail: bool):
        yield from token_files._pack_sequences(
            iter([(pa.array([1]), *encoder.encode(pa.array(["a b c"])))]), 2
        )
        if should_fail:
            raise OSError("a failure made up for the test")

    encoder = encoders.TextEncoder(
        Tokenizer.from_file(queries.tokenizer_file(queries.WORD_TOKENIZER)), 2
    )
    for _ in range(2):
        token_files._write_file(str(tmp_path), 0, generate_batches(should_fail=False))
    with pytest.raises(OSError):
        token_files._write_file(str(tmp_path), 0, generate_batches(should_fail=True))
    assert [len(open_sequences(str(path))) for path in tmp_path.glob("*.arrows")] == [2]


def test_rejects_non_empty_directory_and_incompatible_tokenizer(
    spark, tmp_path, work_dir
):
    Path(tmp_path, "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_test_token_files(spark, str(tmp_path), documents(spark, ["a"]))
    with pytest.raises(ValueError):
        write_test_token_files(
            spark, work_dir, documents(spark, ["a"]), "byte_bpe_50k.json", by_word=True
        )


def test_query_reports_checksums_for_all_documents(spark):
    rows = sorted(
        read_table_rows(get_dataset_dir("sf0.001"), "documents"),
        key=lambda row: row["doc_id"],
    )
    expected = [
        (
            rows[index]["doc_id"],
            start,
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
        )
        for index, start, ids in encode_texts(
            queries.WORD_TOKENIZER, [row["text"] for row in rows]
        )
    ]
    assert_same_rows(queries.token_files(spark, get_dataset_dir("sf0.001")), expected)
