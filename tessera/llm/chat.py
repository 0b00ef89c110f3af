"""Chat conversations as packed token sequences in which shared beginnings occur once.

Conversations that begin with the same turns form a prefix tree. It is written depth first: sorted by their
turns, each conversation only adds what the one before it lacks. Every turn says at which position it stands
in its own conversation and which stretches of the sequence it may attend to, namely its ancestors', so a
model sees each conversation as if it stood alone.

The sequence is cut into shards, one for each partition of the sorted conversations. A shard is read by
itself; it repeats the turns that its first conversation shares with the shard before.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import written

#: A turn is START, the role, SAYS, the text and END. Each is one token, after those of the vocabulary.
START, SAYS, END = "<|start|>", "<|says|>", "<|end|>"
#: Strings that steer this or other chat templates; inside roles and texts they are escaped.
CONTROLS = (START, SAYS, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
CONTROL = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROLS))
ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\+{re.escape(c[1:])}" for c in CONTROLS))
TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(SAYS)}(.*?){re.escape(END)}", re.DOTALL)
#: How the vocabulary's byte pairs split a text into pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: White space that the pattern takes at once without running out of stack.
LONGEST_RUN = 100_000
BLANKS = re.compile(rf"(?<!\s)\s{{{LONGEST_RUN},}}+")

#: start and end are places in the shard, position is that of the first token in its conversation, the loss
#: falls on tokens from loss_start to loss_end, and attends holds the ancestors' stretches.
NODE = "struct<start:bigint,end:bigint,position:bigint,loss_start:bigint,loss_end:bigint,attends:array<struct<start:bigint,end:bigint>>,tokens:array<int>>"


def escape(text: str) -> str:
    """Put a backslash after the first character of every control string, also of one that has some already."""
    return CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def cut_blanks(text: str) -> Iterator[str]:
    """The text in pieces, cut only within runs of white space that are too long for the tokenizer's pattern."""
    at = 0
    for run in BLANKS.finditer(text):
        yield text[at : run.start()]
        for at in range(run.start(), run.end(), LONGEST_RUN):
            yield text[at : min(at + LONGEST_RUN, run.end())]
        at = run.end()
    yield text[at:]


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("chat", pat_str=PIECES, mergeable_ranks=merges, special_tokens={c: len(merges) + 1 + i for i, c in enumerate((START, SAYS, END))})


class Tokenizer:
    """The chat template over a byte-pair vocabulary; it travels to the tasks with its ranks."""

    def __init__(self, folder: str | None = None):
        """``folder`` holds the vocabulary and defaults to the one that TOKENIZER_DIR names."""
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
            self.ranks = file.read()

    def turn(self, role: str, text: str) -> tuple[list[int], int, int]:
        """A turn's tokens, and from where to where they are the text."""
        code = _encoding(self.ranks)
        start, says, end = (code.encode_single_token(c) for c in (START, SAYS, END))
        encode = lambda text: [token for piece in cut_blanks(escape(text)) for token in code.encode_ordinary(piece)]
        head = [start, *encode(role), says]
        said = encode(text)
        return [*head, *said, end], len(head), len(head) + len(said)

    def text(self, tokens: list[int]) -> str:
        return _encoding(self.ranks).decode(tokens)


def format_conversations(conversations: DataFrame, tokenizer: Tokenizer) -> tuple[DataFrame, DataFrame]:
    """Format all ``conversations`` (conv_id, turn, role, text).

    Returns two tables. The first has the turns of all shards (shard, and the fields of ``NODE``): sorted by
    shard and start, their tokens are the training sequence. The second says for every conv_id where its turns
    are (shard, starts).

    Turns are ordered by turn, then role and text, nulls first. Null roles and texts are empty ones. Repeated
    rows are turns of their own. A null conv_id is one conversation. The loss falls on assistants' texts.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))

    @F.arrow_udf("array<binary>")
    def prefixes(column: pa.Array) -> pa.Array:
        """A digest of the turns up to each one: equal beginnings have equal digests."""
        out = []
        for turns in column.to_pylist():
            digest, path = b"", []
            for turn in turns:
                role, text = turn["role"].encode(), turn["text"].encode()
                digest = xxhash.xxh3_128_digest(b"%b%d %b%b" % (digest, len(role), role, text))
                path.append(digest)
            out.append(path)
        return pa.array(out, pa.list_(pa.binary()))

    talks = written(talks.withColumn("path", prefixes("turns")).withColumn("leaf", F.element_at("path", -1)), "conversations")
    distinct = talks.groupBy("leaf").agg(F.first("path").alias("path"), F.first("turns").alias("turns"))

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: list[bytes] = []
        nodes: list[dict] = []
        place = 0
        for batch in batches:
            rows = []
            for leaf, path, turns in zip(*(batch.column(c) for c in ("leaf", "path", "turns"))):
                path, turns = path.as_py(), turns.as_py()
                shared = next((i for i, (a, b) in enumerate(zip(path, before)) if a != b), min(len(path), len(before)))
                nodes = nodes[:shared]
                for turn in turns[shared:]:
                    tokens, a, b = tokenizer.turn(turn["role"], turn["text"])
                    a, b = (a, b) if turn["role"] == "assistant" else (0, 0)
                    position = nodes[-1]["position"] + nodes[-1]["end"] - nodes[-1]["start"] if nodes else 0
                    nodes.append({"start": place, "end": place + len(tokens), "position": position, "loss_start": a, "loss_end": b, "attends": _attended(nodes), "tokens": tokens})
                    place += len(tokens)
                before = path
                rows.append((leaf.as_py(), [n["start"] for n in nodes], nodes[shared:]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), LAID_OUT)] if rows else [pa.array([], t) for t in LAID_OUT], ["leaf", "starts", "nodes"])

    ordered = distinct.repartitionByRange("path").sortWithinPartitions("path")
    laid = ordered.mapInArrow(lay_out, f"leaf binary, starts array<bigint>, nodes array<{NODE}>").withColumn("shard", F.spark_partition_id())
    laid = written(laid, "chat-shards")
    return laid.select("shard", F.inline("nodes")), talks.select("conv_id", "leaf").join(laid.select("leaf", "shard", "starts"), "leaf").drop("leaf")


STRETCHES = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
LAID_OUT = (
    pa.binary(),
    pa.list_(pa.int64()),
    pa.list_(pa.struct({**dict.fromkeys(("start", "end", "position", "loss_start", "loss_end"), pa.int64()), "attends": STRETCHES, "tokens": pa.list_(pa.int32())})),
)


def _attended(ancestors: list[dict]) -> list[dict]:
    """The ancestors' stretches of the shard, those of neighbours joined."""
    if not ancestors:
        return []
    last = ancestors[-1]
    before = last["attends"]
    if before and before[-1]["end"] == last["start"]:
        return [*before[:-1], {"start": before[-1]["start"], "end": last["end"]}]
    return [*before, {"start": last["start"], "end": last["end"]}]


def read_conversations(turns: DataFrame, places: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Read conversations back from their tokens: conv_id, formatted (the whole text with its template),
    turns (role and text, unescaped) and learned (the texts that the loss falls on)."""

    @F.arrow_udf("struct<formatted:string,role:string,text:string,learned:string>")
    def decode(tokens: pa.Array, loss_start: pa.Array, loss_end: pa.Array) -> pa.Array:
        out = []
        for ids, a, b in zip(tokens.to_pylist(), loss_start.to_pylist(), loss_end.to_pylist()):
            formatted = tokenizer.text(ids)
            role, text = TURN.fullmatch(formatted).groups()
            out.append({"formatted": formatted, "role": unescape(role), "text": unescape(text), "learned": unescape(tokenizer.text(ids[a:b]))})
        return pa.array(out, pa.struct(dict.fromkeys(("formatted", "role", "text", "learned"), pa.string())))

    # Conversations with the same turns are read once.
    distinct = places.select("shard", "starts").distinct()
    wanted = distinct.select("shard", "starts", F.posexplode("starts").alias("at", "start"))
    texts = turns.select("shard", "start", decode("tokens", "loss_start", "loss_end").alias("turn"))
    found = wanted.join(texts, ["shard", "start"]).groupBy("shard", "starts").agg(F.sort_array(F.collect_list(F.struct("at", "turn"))).alias("turns"))
    read = found.select(
        "shard",
        "starts",
        F.array_join(F.transform("turns", lambda t: t.turn.formatted), "").alias("formatted"),
        F.transform("turns", lambda t: F.struct(t.turn.role.alias("role"), t.turn.text.alias("text"))).alias("turns"),
        F.array_join(F.transform("turns", lambda t: t.turn.learned), "").alias("learned"),
    )
    return places.join(read, ["shard", "starts"]).select("conv_id", "formatted", "turns", "learned")
