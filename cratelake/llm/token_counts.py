"""Token counts for each field or section of a document.

Encoding sections separately would give wrong counts, because tokens can cross section boundaries.
Each document is therefore encoded once, in full. Its tokens' character spans are interval-joined to
its section spans, and an attribution rule assigns the tokens that cross a boundary. Both sides of
the join are in the same row, so no shuffle is needed.
"""

from collections.abc import Callable, Iterator, Mapping
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratelake.llm.batches import (
    sizes_to_offsets,
    lists,
    sizes_to_parent_indices,
    broadcast_with_worker_cache,
    sanitize_text,
    chunk_slices,
    ranges,
    to_bytes_and_offsets,
    to_struct_array,
)
from cratelake.llm.expressions import let, prefix_scan
from cratelake.llm.tokenizer import Tokenizer, is_lossless, read_definition

# Start offsets and exclusive end offsets, in code points.
Spans = tuple[np.ndarray, np.ndarray]

# Each rule returns the fraction of a token attributed to a section, given its span and the overlap.
ATTRIBUTION_RULES: dict[str, Callable[[Spans, Spans], np.ndarray]] = {
    "first": lambda token, overlap: overlap[0] == token[0],
    "last": lambda token, overlap: overlap[1] == token[1],
    "proportional": lambda token, overlap: (overlap[1] - overlap[0])
    / (token[1] - token[0]),
}

SECTION_FIELDS = {"name": "string", "start": "int", "end": "int"}
COUNTED_SECTION_SCHEMA = (
    "name: string, start: int, end: int, n_tokens: double, n_crossing: long"
)


def count_tokens(
    documents: DataFrame,
    sections: Column,
    tokenizer_file: str,
    rule: str = "last",
    text: Column | str = "text",
) -> DataFrame:
    """Add a document-level ``n_tokens`` column and a ``sections`` column with per-section counts.

    ``sections`` is an array of structs with ``name``, ``start`` and exclusive ``end`` in code
    points. Each gains ``n_tokens`` and ``n_crossing``, the number of tokens that lie only partly
    inside it. ``rule`` assigns such a token to the section containing its ``first`` character, to
    the one containing its ``last`` (so a word's leading space has no effect), or to each section in
    ``proportional`` shares. Under every rule, counts sum to the document total if the sections
    cover the text without gaps or overlaps. The tokenizer must be byte-level.

    Sections may be unordered, leave gaps or overlap; each is clipped to the text and counted
    independently. A section that is null, reversed or has a null bound has zero tokens. Null texts
    and arrays are treated as empty, long texts are not truncated, and duplicate rows get the same
    counts. Existing ``n_tokens`` and ``sections`` columns are overwritten.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(
            f"Choose a rule among {', '.join(ATTRIBUTION_RULES)}, not {rule!r}."
        )
    definition = read_definition(tokenizer_file)
    if not is_lossless(definition):
        raise ValueError(
            f"{tokenizer_file} rewrites the text, so its tokens have no exact spans."
        )
    get_tokenizer = broadcast_with_worker_cache(
        documents.sparkSession, Tokenizer, definition
    )

    def count_in_chunks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            for chunk in chunk_slices(pc.binary_length(columns[0]).to_numpy()):
                texts, *fields = (column[chunk] for column in columns)
                yield _attribute_tokens(get_tokenizer(), texts, fields, rule)

    fields = [
        F.col("sections")[name].cast(f"array<{dtype}>")
        for name, dtype in SECTION_FIELDS.items()
    ]
    return_type = (
        f"struct<n_tokens: long, sections: array<struct<{COUNTED_SECTION_SCHEMA}>>>"
    )
    counts = F.arrow_udf(count_in_chunks, return_type)(sanitize_text(text), *fields)
    output_cols = {
        "n_tokens": F.col("sections.n_tokens"),
        "sections": F.col("sections.sections"),
    }
    with_sections = documents.withColumn("sections", sections)
    return with_sections.withColumn("sections", counts).withColumns(output_cols)


def sentence_sections(text: Column | str) -> Column:
    """Split a text into contiguous sentence sections. A section ends after a line feed, or after
    ``.``, ``!`` or ``?`` followed by a space. An empty text yields one empty section.
    """
    marked = F.regexp_replace(sanitize_text(text), "[.!?] ", ".\n")
    lengths = F.transform(
        F.regexp_extract_all(marked, F.lit(r"[^\n]+\n?|\n|\A\z"), 0), F.length
    )
    return let(
        lengths, lambda sizes: _sections_from_sizes(sizes, lambda _: F.lit("sentence"))
    )


def concat_fields(
    fields: Mapping[str, Column], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate fields, each followed by ``separator``, and return the text and its sections.

    A null field is omitted from the text and gets an empty section.
    """
    parts = [
        F.coalesce(F.concat(value, F.lit(separator)), F.lit(""))
        for value in fields.values()
    ]
    names = F.lit(list(fields))
    return F.concat(*parts), _sections_from_sizes(
        F.array(*map(F.length, parts)), lambda i: names[i]
    )


def _sections_from_sizes(sizes: Column, get_name: Callable[[Column], Column]) -> Column:
    return F.transform(
        prefix_scan(sizes, add),
        lambda end, i: F.struct(
            get_name(i).alias("name"), (end - sizes[i]).alias("start"), end.alias("end")
        ),
    )


def _attribute_tokens(
    tokenizer: Tokenizer, texts: pa.Array, fields: list[pa.ListArray], rule: str
) -> pa.StructArray:
    """Count tokens per text and section for a batch, using offsets into the concatenated texts."""
    ids = tokenizer.encode(texts)
    data, byte_offsets = to_bytes_and_offsets(texts)
    byte_to_char = sizes_to_offsets(data & 0xC0 != 0x80)
    token_offsets = sizes_to_offsets(tokenizer.byte_lengths(ids.values.to_numpy()))
    # A token that contains part of a multi-byte character spans the whole character.
    token_spans = (
        byte_to_char[token_offsets[:-1] + 1] - 1,
        byte_to_char[token_offsets[1:]],
    )

    sizes = fields[0].value_lengths().fill_null(0).to_numpy()
    name, start, end = (field.flatten() for field in fields)
    text_offsets = byte_to_char[byte_offsets]
    text_idx = sizes_to_parent_indices(sizes)
    text_starts = text_offsets[text_idx]
    text_ends = text_offsets[text_idx + 1]
    starts = np.clip(
        text_starts + start.fill_null(2**31 - 1).to_numpy(), text_starts, text_ends
    )
    ends = np.clip(text_starts + end.fill_null(0).to_numpy(), starts, text_ends)

    section_idx, token_idx = _find_overlaps((starts, ends), token_spans)
    span = token_spans[0][token_idx], token_spans[1][token_idx]
    overlap = np.maximum(span[0], starts[section_idx]), np.minimum(
        span[1], ends[section_idx]
    )
    crosses_boundary = (overlap[0] != span[0]) | (overlap[1] != span[1])
    counts = to_struct_array(
        name=name,
        start=start,
        end=end,
        n_tokens=np.bincount(
            section_idx, ATTRIBUTION_RULES[rule](span, overlap), len(starts)
        ).astype(np.float64),
        n_crossing=np.bincount(section_idx[crosses_boundary], minlength=len(starts)),
    )
    n_tokens = ids.value_lengths().cast(pa.int64())
    return to_struct_array(
        n_tokens=n_tokens, sections=lists(counts, sizes_to_offsets(sizes))
    )


def _find_overlaps(sections: Spans, tokens: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Interval-join sections to sorted tokens and return the indices of each overlapping pair."""
    start = np.searchsorted(tokens[1], sections[0], "right")
    stop = np.searchsorted(tokens[0], sections[1], "left")
    sizes = np.where(sections[0] < sections[1], stop - start, 0)
    return sizes_to_parent_indices(sizes), ranges(start, sizes)
