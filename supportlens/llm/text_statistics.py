"""Counts of words, symbols and repetition in whole texts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from .frames import map_batches

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_ALL_BUT_SYMBOLS = bytes(b for b in range(256) if b not in b"#*$%&|<>")
_CONTINUATION = bytes(range(0x80, 0xC0))


def _repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words in windows of ``width`` words that occur twice or more, the first time included."""
    windows = list(zip(*(words[i:] for i in range(width))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total = end = 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            total += at + width - max(at, end)
            end = at + width
    return total


def statistics_of(text: str) -> tuple[int, ...]:
    """STATISTICS of one text.  Words are parted by ASCII white space, lines by newlines; both keep their case."""
    data = text.encode()
    words = data.split()
    lines = Counter(line for line in data.split(b"\n") if line and not line.isspace())
    joined = b"".join(words)
    return (
        len(words),
        len(joined.translate(None, _CONTINUATION)),
        len(data.translate(None, _ALL_BUT_SYMBOLS)),
        lines.total() - len(lines),
        _repeated_words(words),
    )


def text_statistics(df: DataFrame) -> DataFrame:
    """``df`` without ``text``, with STATISTICS of it as long columns; null texts have zeros.

    Columns of those names are replaced.

    n_words, word_chars: words and the characters in them.  n_symbols: characters
    of ``#*$%&|<>``.  n_dup_lines: lines with a word that equal an earlier line.
    n_repeat_words: words in a window of three that occurs again in the text.
    """
    rows = df.drop(*STATISTICS)
    rest = [f for f in rows.schema.fields if f.name != "text"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics_of(text.as_py() or "") for text in batch.column("text")]
            columns = [pa.array([x[i] for x in found], pa.int64()) for i in range(len(STATISTICS))]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), *columns], [*(f.name for f in rest), *STATISTICS])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), *(f"{c} long" for c in STATISTICS)])
    return map_batches(rows, count, schema)
