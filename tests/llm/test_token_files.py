import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import xxhash
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from planledger.llm.corpus import WORD_TOKENIZER, get_tokenizer_path
from planledger.llm.token_files import read_token_files, write_token_files
from planledger.llm.tokenizing import Encoder, WordEncoder
from tests.llm.support import EDGE_CASE_ROWS, make_documents, generate_words


def make_edge_case_rows():
    """Generate synthetic rows with special tokens, combining marks and unusual whitespace."""
    rng = random.Random(12)
    fragments = [
        " ",
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\x85",
        " ",
        "́",
        "e",
        "It's",
        "'LL",
        "ΟΔΟΣ",
    ]
    fragments += ["<|endoftext|>", "<|", "42", "...", "😀", "İ", "\u0958", "\0", "word"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts),
        (2**62, " ".join(generate_words(rng, 30_000))),
    ]
    return rng.sample(rows, len(rows))


def place_of(row):
    doc_id, text = row
    text_hash = int.from_bytes(
        xxhash.xxh64_digest((text or "").encode(), seed=42), signed=True
    )
    return doc_id is not None, doc_id or 0, text_hash


def list_manifest_files(spark, output_dir):
    manifest = spark.read.parquet(f"{output_dir}/manifest").orderBy("start")
    return [Path(row.file.removeprefix("file:")) for row in manifest.collect()]


@pytest.mark.parametrize(
    "name, kind, end_id, code",
    [
        (WORD_TOKENIZER, WordEncoder, 2, "H"),
        ("byte_bpe_50k.json", Encoder, 70_000, "I"),
    ],
)
def test_files_store_token_ids_in_doc_id_order(
    spark, tmp_path, name, kind, end_id, code
):
    rows = make_edge_case_rows()
    tokenizer_path = get_tokenizer_path(name)
    documents = make_documents(spark, rows, "start", "token_ids")
    write_token_files(
        documents, str(tmp_path), kind(spark, tokenizer_path), end_id, file_bytes=2000
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    all_ids = []
    for doc_id, text in sorted(rows, key=place_of):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        expected.append((doc_id, len(all_ids), ids))
        all_ids += ids
    assert read_token_files(spark, str(tmp_path)).orderBy("start").collect() == expected
    subset = read_token_files(spark, str(tmp_path), [250, 0, -5, 404]).orderBy("start")
    assert subset.collect() == [row for row in expected if row[0] in (-5, 0, 250)]

    files = list_manifest_files(spark, tmp_path)
    compressed = b"".join(file.read_bytes() for file in files)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert len(files) > 3 and decompressed == struct.pack(
        f"<{len(all_ids)}{code}", *all_ids
    )


def test_corrupt_frame_fails_only_reads_that_include_it(spark, tmp_path):
    encoder = WordEncoder(spark, get_tokenizer_path(WORD_TOKENIZER))
    write_token_files(
        make_documents(spark, [(1, "one"), (2, "")]), str(tmp_path), encoder, 2
    )
    # Deliberately corrupt the first token ID in the first frame.
    file = list_manifest_files(spark, tmp_path)[0]
    data = bytearray(file.read_bytes())
    data[9] ^= 1
    file.write_bytes(data)
    intact = read_token_files(spark, str(tmp_path), [2], packed=True)
    assert intact.collect() == [(2, 2, b"\2\0\0\0")]
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path), [1]).collect()


def test_empty_input_writes_no_token_files(spark, tmp_path):
    encoder = WordEncoder(spark, get_tokenizer_path(WORD_TOKENIZER))
    write_token_files(make_documents(spark, []), str(tmp_path), encoder, 2)
    assert read_token_files(spark, str(tmp_path)).isEmpty() and not list_manifest_files(
        spark, tmp_path
    )


@pytest.mark.parametrize("room", [3000, 1 << 20])
def test_cached_word_encoding_matches_full_text_encoding(spark, monkeypatch, room):
    monkeypatch.setattr("planledger.llm.word_memory.MAX_BYTES", room)
    batches = [
        pa.record_batch({"text": pa.array([t], pa.string())})
        for _, t in make_edge_case_rows()
    ]
    per_word_ids, full_text_ids = (
        [
            ids.to_pylist()
            for _, ids in encoder_cls(spark, get_tokenizer_path(WORD_TOKENIZER)).encode(
                batches
            )
        ]
        for encoder_cls in (WordEncoder, Encoder)
    )
    assert per_word_ids == full_text_ids


def test_word_encoder_rejects_tokenizer_that_encodes_whitespace(spark):
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(spark, get_tokenizer_path("byte_bpe_50k.json"))
