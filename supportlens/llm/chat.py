"""Chat transcripts rebuilt from event logs and rendered for training."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .frames import map_batches

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", re.S)
_FORMATTED = "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>"


def escape(text: str) -> str:
    """``text`` without control strings: a backslash more between every < and |."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def fold(events: Iterator[tuple[int | None, str | None, str | None, str | None]]) -> list[tuple[str, str]]:
    """Final (role, text) messages after the events (message, kind, role, text) of one conversation.

    ``start`` opens a message, ``delta`` appends to it, ``edit`` replaces its
    text, and ``regenerate`` empties it and drops all messages after it.  An
    event for a message that isn't there opens it; unknown kinds are errors.
    """
    messages: dict[int | None, tuple[str, list[str]]] = {}
    for message, kind, role, text in events:
        if message not in messages:
            messages[message] = role or "", []
        if kind in ("start", "edit"):
            messages[message] = messages[message][0] if role is None else role, [text or ""]
        elif kind == "delta":
            messages[message][1].append(text or "")
        elif kind == "regenerate":
            while next(reversed(messages)) != message:
                messages.popitem()
            messages[message][1].clear()
        else:
            raise ValueError(f"unknown event kind {kind!r}")
    return [(role, "".join(parts)) for role, parts in messages.values()]


def render(messages: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The transcript, and the character ranges that bear loss: the assistant's texts."""
    out, spans, at = [], [], 0
    for role, text in messages:
        head, body = f"{START}{_escape_role(role)}\n", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        out.append(f"{head}{body}{END}\n")
        at += len(out[-1])
    return "".join(out), spans


def format_conversations(events: DataFrame) -> DataFrame:
    """One transcript for each conversation of an event log.

    Takes ``conv_id``, ``seq`` (order of events), ``message``, ``kind``,
    ``role`` and ``text``; see ``fold``.  Returns ``conv_id``, ``formatted`` and
    ``loss_spans``.  Null texts and roles count as empty.  Events without a
    conv_id form one conversation.  Equal ``seq`` are ordered by the other
    columns.  Events are read in order, so a task holds one conversation.
    """
    order = ["conv_id", "seq", "message", "kind", "role", "text"]
    events = events.select(F.col("conv_id").cast("long"), "seq", F.col("message").cast("long"), "kind", "role", "text")
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, own, out = None, [], []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            ids, texts, spans = zip(*rows) if rows else ((), (), ())
            spans = [[{"start": a, "end": b} for a, b in x] for x in spans]
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(spans, kind)], ["conv_id", "formatted", "loss_spans"])

        for batch in batches:
            for conv_id, *event in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "message", "kind", "role", "text"))):
                if own and conv_id != current:
                    out.append((current, *render(fold(own))))
                    own = []
                current = conv_id
                own.append(event)
                if len(out) == 1000:
                    yield batch_of(out)
                    out = []
        if own:
            out.append((current, *render(fold(own))))
        yield batch_of(out)

    return map_batches(events.repartition("conv_id").sortWithinPartitions(*order), run, _FORMATTED)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) messages of a transcript."""
    return [(_unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def transcript_digests(transcripts: DataFrame) -> DataFrame:
    """What is read back from transcripts: turns, text under the loss mask, and sizes."""
    fields = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_spans"))):
                turns = read_turns(text)
                loss = "".join(unescape(text[x["start"] : x["end"]]) for x in spans)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                out.append((conv_id, len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            kinds = [pa.string() if f.endswith("sha256") else pa.int64() for f in fields]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)], fields)

    return map_batches(transcripts, digest, ", ".join(f"{f} {'string' if f.endswith('sha256') else 'long'}" for f in fields))
