"""Formatting conversations for training, with shared beginnings stored once.

Conversations are sorted by the hashes of their turns, so that those with the
same first turns follow each other; that is the depth-first order of their
prefix tree. One pass over the sorted rows writes each turn's tokens when the
tree reaches it and keeps only the current branch in memory. The stream is cut
into packs of about ``PACK_TOKENS`` tokens or ``PACK_CONVERSATIONS`` conversations; a
pack repeats the turns that it needs, so it can be trained on alone. A first
turn that a third of all conversations share therefore spreads over many packs
and tasks.

In a pack every token has the position that it has in its conversation, and
every turn lists the intervals of the tokens before it on its branch. Attention
goes there and, causally, to the turn itself.

A turn reads ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line
feed. Control strings of common templates inside a text get a backslash after
their first character, one more if they have some already.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.bpe import BytePairCodec, default_ranks_path, read_ranks

PACK_TOKENS = 32_768
PACK_CONVERSATIONS = 1024
TRAINED_ROLE = "assistant"
START, END = "<|im_start|>", "<|im_end|>"
CONTROL = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_CONTROL = "|".join(f"(?<={re.escape(c[0])})(?={{}}{re.escape(c[1:])})" for c in CONTROL)
_BARE = re.compile(_CONTROL.replace("{}", r"\\*"))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROL))
_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + r"\n", re.DOTALL)

INTERVAL = pa.struct([("start", pa.int32()), ("end", pa.int32())])
PACK = pa.schema([
    ("token_ids", pa.list_(pa.int32())),
    ("position_ids", pa.list_(pa.int32())),
    ("turns", pa.list_(pa.struct([
        ("start", pa.int32()), ("end", pa.int32()), ("loss", INTERVAL), ("visible", pa.list_(INTERVAL)),
    ]))),
    ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("last_turn", pa.int32())]))),
])
_INTERVAL_SQL = "struct<start: int, end: int>"
PACK_SQL = (
    f"token_ids array<int>, position_ids array<int>, turns array<struct<start: int, end: int, loss: {_INTERVAL_SQL}, "
    f"visible: array<{_INTERVAL_SQL}>>>, conversations array<struct<conv_id: long, last_turn: int>>"
)


def escape(text: str) -> str:
    """``text`` with its control strings broken."""
    return _BARE.sub(r"\\", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub("", text)


def turn_parts(role: str, text: str) -> tuple[str, str, str]:
    """What stands before, in and after a turn's text."""
    return START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n", escape(text), END + "\n"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    return [
        (re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(text))
        for role, text in _TURN.findall(formatted)
    ]


class _Pack:
    """The tokens, turns and conversations of one pack; ``branch`` is the path to the newest turn."""

    def __init__(self):
        self.tokens, self.positions, self.turns, self.conversations, self.branch = [], [], [], [], []

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """How many first turns the branch has already."""
        n = 0
        while n < min(len(turns), len(self.branch)) and self.branch[n][0] == turns[n]:
            n += 1
        return n

    def add(self, conv_id: int, turns: list[tuple[str, str]], encoded: dict[str, list[int]]) -> None:
        del self.branch[self.shared(turns) :]
        for role, text in turns[len(self.branch) :]:
            visible, position = [], 0
            if self.branch:
                last = self.turns[self.branch[-1][1]]
                visible, position = [dict(x) for x in last["visible"]], self.positions[last["end"] - 1] + 1
                if visible and visible[-1]["end"] == last["start"]:
                    visible[-1]["end"] = last["end"]
                else:
                    visible.append({"start": last["start"], "end": last["end"]})
            before, body, after = (encoded[part] for part in turn_parts(role, text))
            start = len(self.tokens)
            body_start = start + len(before)
            self.tokens += [*before, *body, *after]
            self.positions += range(position, position + len(self.tokens) - start)
            loss = {"start": body_start, "end": body_start + len(body)} if role == TRAINED_ROLE else None
            self.branch.append(((role, text), len(self.turns)))
            self.turns.append({"start": start, "end": len(self.tokens), "loss": loss, "visible": visible})
        self.conversations.append({"conv_id": conv_id, "last_turn": self.branch[-1][1]})

    def row(self) -> dict:
        return {"token_ids": self.tokens, "position_ids": self.positions, "turns": self.turns, "conversations": self.conversations}


def _packs(batches: Iterator[pa.RecordBatch], codec) -> Iterator[pa.RecordBatch]:
    pack = _Pack()
    for batch in batches:
        rows = [
            (conv_id, [(turn["role"] or "", turn["text"] or "") for turn in turns])
            for conv_id, turns in zip(batch["conv_id"].to_pylist(), batch["turns"].to_pylist())
        ]
        parts = list(dict.fromkeys(part for _, turns in rows for turn in turns for part in turn_parts(*turn)))
        encoded = {part: ids.tolist() for part, ids in zip(parts, codec.value.encode_batch(parts))}
        for conv_id, turns in rows:
            new = sum(len(encoded[part]) for turn in turns[pack.shared(turns) :] for part in turn_parts(*turn))
            full = len(pack.tokens) + new > PACK_TOKENS or len(pack.conversations) >= PACK_CONVERSATIONS
            if full and pack.conversations:
                yield pa.RecordBatch.from_pylist([pack.row()], PACK)
                pack = _Pack()
            pack.add(conv_id, turns, encoded)
    if pack.conversations:
        yield pa.RecordBatch.from_pylist([pack.row()], PACK)


def _broadcast_codec(df: DataFrame, ranks_path: str | None):
    return df.sparkSession.sparkContext.broadcast(BytePairCodec(read_ranks(ranks_path or default_ranks_path())))


def pack_conversations(turns: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Packs of formatted conversations from rows ``conv_id, turn, role, text``.

    A pack has ``token_ids``, ``position_ids``, its ``turns`` (their token interval, the
    interval that training learns from, if any, and the intervals visible to
    them) and its ``conversations`` with each one's last turn. Rows stand in the
    order of ``turn``, then role and text, nulls first; repeated rows are
    repeated turns. Null roles and texts count as empty. Rows of a null
    ``conv_id`` form one conversation. Other columns are not read. How
    conversations fall into packs depends on the number of partitions.
    """
    codec = _broadcast_codec(turns, ranks_path)
    turn = F.struct("turn", "role", "text")
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))))
    return (
        whole.withColumn("_path", path)
        .repartitionByRange("_path", "conv_id")
        .sortWithinPartitions("_path", "conv_id")
        .select("conv_id", "turns")
        .mapInArrow(lambda batches: _packs(batches, codec), PACK_SQL)
    )


def _read(batches: Iterator[pa.RecordBatch], codec) -> Iterator[pa.RecordBatch]:
    decoder = codec.value
    for batch in batches:
        for pack in batch.to_pylist():
            tokens, turns, seen = pack["token_ids"], pack["turns"], {}
            losses = [turn["loss"] for turn in turns if turn["loss"]]
            for conversation in pack["conversations"]:
                last = conversation["last_turn"]
                if last not in seen:
                    parts = [*turns[last]["visible"], turns[last]]
                    formatted = b"".join(decoder.decode(tokens[p["start"] : p["end"]]) for p in parts).decode("utf-8")
                    learnt = [
                        unescape(decoder.decode(tokens[x["start"] : x["end"]]).decode("utf-8"))
                        for p in parts for x in losses if p["start"] <= x["start"] < p["end"]
                    ]
                    seen = {last: (parse_turns(formatted), learnt, len(formatted))}
                conversation["read"] = seen[last]
            read = [c["read"] for c in pack["conversations"]]
            yield pa.RecordBatch.from_arrays([
                pa.array([c["conv_id"] for c in pack["conversations"]], pa.int64()),
                pa.array([[{"role": r, "text": t} for r, t in x[0]] for x in read], pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                pa.array([x[1] for x in read], pa.list_(pa.string())),
                pa.array([x[2] for x in read], pa.int64()),
            ], ["conv_id", "turns", "learnt", "formatted_chars"])


def read_conversations(packs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Reads each conversation back from the tokens of its pack.

    Returns ``conv_id``, ``turns`` (role and text), ``learnt`` (the texts that training
    learns from) and ``formatted_chars``.
    """
    codec = _broadcast_codec(packs, ranks_path)
    schema = "conv_id long, turns array<struct<role: string, text: string>>, learnt array<string>, formatted_chars long"
    return packs.mapInArrow(lambda batches: _read(batches, codec), schema)
