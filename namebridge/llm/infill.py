"""Apply the fill-in-the-middle (FIM) transformation to texts for left-to-right models (Bavarian et al., 2022).

Each text is split at two random positions into prefix, middle and suffix. Each section is written after its sentinel,
with the middle last. The output is assembled with a secondary sort: sections are emitted as chunks with a bounded
number of units, keyed by document and output position, and the shuffle delivers them in order. Checksums are therefore
computed incrementally, and verifying the round trip never requires holding a whole output in memory.

A null text is treated as empty and left untransformed. A null id is hashed as an empty string. Every input row,
including duplicates, produces one output row, and empty input returns no rows. Only ``doc_id`` and ``text`` are read,
so other column names cannot conflict. Very long texts simply produce more chunks.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namebridge.llm.columns import text_or_empty
from namebridge.plans.parallel import get_max_parallelism

PREFIX, MIDDLE, SUFFIX = range(3)
SENTINELS = {PREFIX: "<P>", MIDDLE: "<M>", SUFFIX: "<S>"}
LAYOUTS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

DOC_METADATA_SCHEMA = (
    "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint"
)
TEXT_BYTES_PER_TASK = 32 << 20

_SECTION_BY_SENTINEL = {
    sentinel.encode(): section for section, sentinel in SENTINELS.items()
}
_SENTINEL_PATTERN = re.compile(b"(" + b"|".join(_SECTION_BY_SENTINEL) + b")")
# A document's metadata row sorts after all of its sections.
_END_SECTION = len(SENTINELS)


@dataclass(frozen=True)
class FillInMiddle:
    """Split and reorder texts at unit boundaries. A unit is a run of ASCII letters or any other single character.

    The split points and the form depend only on ``seed`` and ``doc_id``. A text that is empty or contains a sentinel is
    left untransformed, since it could not be restored. Results contain ``doc_id``, the unit count ``n``, the ``form``
    ('plain', 'psm' or 'spm'), and ``prefix_chars`` and ``middle_chars`` in code points (null for 'plain').

    Attributes:
        percent: Percentage of documents to transform.
        suffix_first_percent: Percentage of transformed documents that use the 'spm' form.
        piece_units: Maximum number of units per chunk. Affects performance only, never the result.
    """

    seed: int = 1
    percent: int = 90
    suffix_first_percent: int = 20
    piece_units: int = 16_384

    def transform(self, docs: DataFrame) -> DataFrame:
        """Return each document with the ``output`` text to train on."""
        return (
            self._pieces(docs)
            .mapPartitions(_assemble_outputs)
            .toDF(f"{DOC_METADATA_SCHEMA}, output string")
        )

    def digests(self, docs: DataFrame) -> DataFrame:
        """Return each document with the SHA-256 digests of its output and of the text restored from that output.

        Restoration uses only the output stream and its form. It assigns text to the section of the most recent
        sentinel, then restores the section order with a sort within partitions, which needs no shuffle and can spill.
        """
        metadata_schema = f"{DOC_METADATA_SCHEMA}, output_sha256 string"
        schema = f"document bigint, section int, part bigint, piece binary, facts struct<{metadata_schema}>"
        sections = (
            self._pieces(docs).mapPartitions(_hash_and_split_outputs).toDF(schema)
        )
        restored = sections.sortWithinPartitions("document", "section", "part").select(
            "piece", "facts"
        )
        return restored.mapInArrow(
            _hash_restored_texts, f"{metadata_schema}, restored_sha256 string"
        )

    def _pieces(self, docs: DataFrame) -> RDD:
        """Return the chunks of all outputs in order, with each document's metadata preceding its chunks.

        Adaptive query execution does not size this shuffle and its tasks sort in memory, so the partition count is
        derived from the total text size.
        """
        texts = docs.select(
            F.col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
        )
        total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
        num_partitions = max(
            1 + total_bytes // TEXT_BYTES_PER_TASK,
            get_max_parallelism(docs.sparkSession),
        )
        keyed_rdd = texts.rdd.mapPartitionsWithIndex(self._keyed)
        return keyed_rdd.repartitionAndSortWithinPartitions(
            num_partitions, lambda key: key[0]
        )

    def _keyed(self, partition_index: int, rows: Iterable[tuple]) -> Iterator[tuple]:
        """Key each chunk by shuffle key, input partition index, row index and position.

        The shuffle key excludes the row index so that a retried task sends each row to the same partition as the failed
        attempt. It is salted with the input partition index to avoid skew from heavily duplicated ids.
        """
        compress = zstandard.ZstdCompressor(level=1).compress
        for row_index, (doc_id, text) in enumerate(rows):
            digest = hashlib.sha256(
                f"{self.seed}:{'' if doc_id is None else doc_id}".encode()
            ).digest()
            *random_values, shuffle_hash = np.frombuffer(digest, ">u4", 5).tolist()
            metadata, chunks = self._cut(bytes(text), *random_values)
            doc_key = shuffle_hash + partition_index, partition_index, row_index
            yield (*doc_key, 0), (doc_id, *metadata)
            for position, chunk in enumerate(chunks, start=1):
                yield (*doc_key, position), compress(chunk)

    def _cut(
        self, text: bytes, rand_a: int, rand_b: int, rand_fim: int, rand_form: int
    ) -> tuple[tuple, Iterator[bytes]]:
        """Return a text's metadata and output chunks.

        The random values select the two split points, whether to apply FIM, and the form, respectively.
        """
        byte_values = np.frombuffer(text, np.uint8)
        is_char_start = (byte_values & 0xC0) != 0x80
        is_letter = (byte_values | 0x20) - np.uint8(ord("a")) < 26
        is_unit_start = np.append(is_char_start, True)
        is_unit_start[1:-1] &= ~(is_letter[1:] & is_letter[:-1])
        offsets = np.flatnonzero(is_unit_start)
        n = len(offsets) - 1

        def iter_chunks(first: int, last: int, sentinel: str = "") -> Iterator[bytes]:
            header = sentinel.encode()
            for start, end in pairwise(
                offsets[
                    [
                        first,
                        *range(first + self.piece_units, last, self.piece_units),
                        last,
                    ]
                ]
            ):
                yield header + text[start:end]
                header = b""

        if not text or rand_fim % 100 >= self.percent or _SENTINEL_PATTERN.search(text):
            return (n, "plain", None, None), iter_chunks(0, n)
        form = "spm" if rand_form % 100 < self.suffix_first_percent else "psm"
        splits = [0, *sorted((rand_a % (n + 1), rand_b % (n + 1))), n]
        char_counts = (
            int(np.count_nonzero(is_char_start[start:end]))
            for start, end in pairwise(offsets[splits[:3]])
        )
        sections = (
            iter_chunks(splits[section], splits[section + 1], SENTINELS[section])
            for section in LAYOUTS[form]
        )
        return (n, form, *char_counts), (
            chunk for section in sections for chunk in section
        )


def restore_text(outputs: DataFrame) -> DataFrame:
    """Reconstruct the original ``text`` from the ``output`` and ``form`` columns. It is null if either is null."""
    sections = F.split("output", "|".join(SENTINELS.values()))
    text = F.when(F.col("form") == "plain", F.col("output"))
    for form, layout in LAYOUTS.items():
        ordered_sections = (
            F.get(sections, 1 + layout.index(section))
            for section in (PREFIX, MIDDLE, SUFFIX)
        )
        text = text.when(F.col("form") == form, F.concat(*ordered_sections))
    return outputs.withColumn("text", text)


def _iter_documents(stream: Iterable[tuple]) -> Iterator[tuple[tuple, Iterator[bytes]]]:
    """Group a sorted stream by document and yield each document's metadata and decompressed chunks."""
    decompress = zstandard.ZstdDecompressor().decompress
    for _, entries in groupby(stream, lambda entry: entry[0][:-1]):
        values = (value for _, value in entries)
        yield next(values), map(decompress, values)


def _assemble_outputs(stream: Iterable[tuple]) -> Iterator[tuple]:
    for metadata, chunks in _iter_documents(stream):
        yield *metadata, b"".join(chunks).decode(errors="replace")


def _hash_and_split_outputs(stream: Iterable[tuple]) -> Iterator[tuple]:
    """Hash each output and split it on sentinels, tagging each text segment with its section."""
    for doc_index, (metadata, chunks) in enumerate(_iter_documents(stream)):
        _, _, form, _, _ = metadata
        digest = hashlib.sha256()
        section = PREFIX
        part = 0
        for chunk in chunks:
            digest.update(chunk)
            for i, segment in enumerate(
                [chunk] if form == "plain" else _SENTINEL_PATTERN.split(chunk)
            ):
                if i % 2:
                    section = _SECTION_BY_SENTINEL[segment]
                elif segment:
                    part += 1
                    yield doc_index, section, part, segment, None
        yield doc_index, _END_SECTION, 0, None, (*metadata, digest.hexdigest())


def _hash_restored_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest = hashlib.sha256()
    for batch in batches:
        hex_digests = []
        for chunk in batch["piece"]:
            if chunk.is_valid:
                digest.update(chunk.as_buffer())
            else:
                hex_digests.append(digest.hexdigest())
                digest = hashlib.sha256()
        metadata = pa.RecordBatch.from_struct_array(batch["facts"].drop_null())
        yield metadata.append_column(
            "restored_sha256", pa.array(hex_digests, pa.string())
        )
