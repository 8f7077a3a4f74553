"""Chat transcripts as prefix trees: conversations that begin alike share those turns.

Each tree is one sequence of characters, its turns depth first. A turn that several
conversations share stands there once. For every turn the tree tells the position of its
first character in a conversation, and which earlier stretches of the sequence belong to
its own conversation, so that attention can be held to them.

Where more follows a shared turn than one tree may hold, the turn becomes a tree of its own
and the trees below name it in `above`: it still stands once.

A turn is `<role>text</>` and a line end. In roles and texts, a backslash stands before
each backslash, `<` and `>`, so that no text can look like a mark.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import sorted_groups, stored

CLOSE = "</>\n"
TREE = ("tree string, above array<string>, text string, starts array<int>, positions array<int>, loss_from array<int>, loss_to array<int>, "
        "seen_by array<int>, seen_from array<int>, seen_to array<int>, leaves array<string>, leaf_turns array<int>")
_TURN = re.compile(r"<((?:[^\\<>]++|\\.)*+)>((?:[^\\<>]++|\\.)*+)</>\n", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"([\\<>])", r"\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


@dataclass
class _Turn:
    role: str
    text: str
    below: dict[tuple[str, str], _Turn] = field(default_factory=dict)
    conversations: list[str] = field(default_factory=list)


def _formatted(role: str, text: str) -> tuple[str, str]:
    """A turn's opening mark and its text, as they are written."""
    return f"<{escape(role)}>", escape(text)


def _emit(tree: str, above: list[str], first: int, root: _Turn, trained_role: str) -> dict:
    """The tree's sequence with its positions from `first` on, loss spans and, for each turn, the stretches of its ancestors."""
    out = {name.split()[0]: [] for name in TREE.split(", ")} | {"tree": tree, "above": above}
    parts, size = out["text"], 0
    todo = [(turn, first, []) for turn in reversed(root.below.values())]
    while todo:
        turn, position, seen = todo.pop()
        index, start = len(out["starts"]), size
        opened, body = _formatted(turn.role, turn.text)
        parts.append(opened + body + CLOSE)
        size += len(parts[-1])
        out["starts"].append(start)
        out["positions"].append(position)
        trained = turn.role == trained_role
        out["loss_from"].append(start + len(opened))
        out["loss_to"].append(start + len(opened) + len(body) * trained)
        for low, high in seen:
            out["seen_by"].append(index)
            out["seen_from"].append(low)
            out["seen_to"].append(high)
        out["leaves"].extend(turn.conversations)
        out["leaf_turns"].extend([index] * len(turn.conversations))
        # A first child stands right behind its parent: their stretches are one.
        joined = [*seen[:-1], (seen[-1][0], size)] if seen and seen[-1][1] == start else [*seen, (start, size)]
        todo.extend((child, position + size - start, joined) for child in reversed(turn.below.values()))
    return out | {"text": "".join(parts)}


def chat_trees(conversations: DataFrame, trained_role: str = "assistant", tree_chars: int = 2_000_000) -> tuple[DataFrame, DataFrame]:
    """The prefix trees of `conversations` (conv_id, turn, role, text), and the members: conv_id, conversation.

    `conversation` names a distinct sequence of turns, as `leaves` of the trees do. Rows are
    ordered by turn, then role, then text; nulls come first, and a null role or text is an
    empty one. Rows without conv_id are one conversation. Texts of `trained_role` carry the
    loss. Other columns are ignored.

    Conversations with the same first turn share a tree. If they hold over `tree_chars`
    characters together, the turn is a tree of its own, and those with the same second turn share
    the next one, and so on. `above` names the trees that come before, from the first turn on;
    a turn attends to all of them, and positions go on from there. Only a single conversation
    can make a tree larger than `tree_chars`.
    """
    turns = conversations.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("row"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    whole = whole.select("conv_id", F.col("rows.role").alias("roles"), F.col("rows.text").alias("texts"))
    whole = stored(whole.withColumn("conversation", F.sha2(F.to_json(F.struct("roles", "texts")), 256)), "conversations")
    distinct = whole.groupBy("conversation").agg(F.first("roles").alias("roles"), F.first("texts").alias("texts"))
    distinct = stored(distinct.mapInPandas(_beginnings, "conversation string, roles array<string>, texts array<string>, nodes array<string>, places array<long>"), "beginnings")

    # A node is a beginning that conversations share. Large ones are cut off as trees of one turn.
    rest = F.element_at("places", -1) - F.col("places")[F.col("at")]
    nodes = distinct.select("conversation", "places", F.posexplode("nodes").alias("at", "node")).select("conversation", "at", "node", rest.alias("size"))
    large = nodes.groupBy("node").agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.min("conversation").alias("shown_by"))
    large = stored(large.where((F.col("size") > tree_chars) & (F.col("n") > 1)).select("node", "shown_by"), "large-beginnings")
    cuts = nodes.join(large, "node", "left_semi").groupBy("conversation").agg(F.count("*").cast("int").alias("cut"))
    placed = distinct.join(cuts, "conversation", "left").withColumn("cut", F.coalesce("cut", F.lit(0)))

    def part(start: Column, size: Column) -> list[Column]:
        return [F.col("nodes")[start].alias("tree"), F.slice("nodes", F.lit(1), start).alias("above"), F.col("places")[start].alias("first"),
                F.slice("roles", start + 1, size).alias("roles"), F.slice("texts", start + 1, size).alias("texts")]

    below = placed.where(F.size("nodes") > F.col("cut")).select("conversation", *part(F.col("cut"), F.size("nodes")))
    at = (F.array_position("nodes", F.col("node")) - 1).cast("int")
    shown = large.join(distinct.withColumnRenamed("conversation", "shown_by"), "shown_by").withColumn("at", at)
    ends = placed.where(F.size("nodes") == F.col("cut")).select("conversation", F.element_at("nodes", -1).alias("tree"))
    stems = shown.select(*part(F.col("at"), F.lit(1))).join(ends, "tree", "left").select(below.columns)
    dealt = below.unionByName(stems).select("tree", "conversation", "above", "first", "roles", "texts").repartition("tree").sortWithinPartitions("tree", "conversation")

    def grow(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, size = [], 0
        for tree, names, above, first, all_roles, all_texts in sorted_groups(frames):
            root = _Turn("", "")
            for name, roles, texts in zip(names, all_roles, all_texts):
                turn = root
                for key in zip(roles, texts):
                    turn = turn.below.setdefault(key, _Turn(*key))
                if name is not None:
                    turn.conversations.append(name)
            out.append(_emit(tree[0], above[0], int(first[0]), root, trained_role))
            size += len(out[-1]["text"])
            if size > 1_000_000 or len(out) >= 500:
                yield pd.DataFrame(out)
                out, size = [], 0
        if out:
            yield pd.DataFrame(out)

    return stored(dealt.mapInPandas(grow, TREE), "chat-trees"), whole.select("conv_id", "conversation")


def _beginnings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds `nodes`, a digest of the conversation up to each turn, and `places`, where each turn begins and the last one ends."""
    for frame in frames:
        nodes, places = [], []
        for roles, texts in zip(frame["roles"], frame["texts"]):
            seen, names, ends = hashlib.sha256(), [], [0]
            for role, text in zip(roles, texts):
                opened, body = _formatted(role, text)
                seen.update((opened + body + CLOSE).encode())
                names.append(seen.hexdigest())
                ends.append(ends[-1] + len(opened) + len(body) + len(CLOSE))
            nodes.append(names)
            places.append(ends)
        yield frame.assign(nodes=nodes, places=places)


def read_conversations(trees: DataFrame) -> DataFrame:
    """Each conversation read back from its trees' characters: conversation, n_turns, turns_sha256, loss_chars,
    loss_sha256 and formatted_chars.

    turns_sha256 covers role, line end, text, line end of each turn; loss_sha256 the texts
    under the loss, one after the other.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame([row for tree in frame.itertuples() for row in _read(tree)],
                               columns=["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    # The turns that come before a tree, each a tree of its own.
    turn = F.struct("at", "text", F.col("loss_from")[0].alias("loss_from"), F.col("loss_to")[0].alias("loss_to"))
    named = trees.select(F.col("tree").alias("below"), F.posexplode("above").alias("at", "tree"))
    before = named.join(trees.select("tree", "text", "loss_from", "loss_to"), "tree").groupBy("below").agg(F.sort_array(F.collect_list(turn)).alias("before"))
    cut = trees.where(F.size("above") > 0).join(before.withColumnRenamed("below", "tree"), "tree")
    alone = trees.where(F.size("above") == 0).withColumn("before", F.array().cast(cut.schema["before"].dataType))
    return cut.unionByName(alone).mapInPandas(read, "conversation string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _read(tree) -> Iterator[tuple]:
    ends = np.append(tree.starts[1:], len(tree.text))
    for name, leaf in zip(tree.leaves, tree.leaf_turns):
        low, high = np.searchsorted(tree.seen_by, [leaf, leaf + 1])
        stretches = [*zip(tree.seen_from[low:high], tree.seen_to[low:high]), (tree.starts[leaf], ends[leaf])]
        formatted = "".join([turn["text"] for turn in tree.before] + [tree.text[a:b] for a, b in stretches])
        turns = [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]
        trained = [unescape(turn["text"][turn["loss_from"] : turn["loss_to"]]) for turn in tree.before]
        for a, b in stretches:
            first, last = np.searchsorted(tree.loss_from, [a, b])
            trained.extend(unescape(tree.text[x:y]) for x, y in zip(tree.loss_from[first:last], tree.loss_to[first:last]))
        loss = "".join(trained)
        yield (name, len(turns), hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest(),
               len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(formatted))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """conv_id and what `read_conversations` finds for it in the trees of `conversations`."""
    trees, members = chat_trees(conversations)
    return members.join(read_conversations(trees), "conversation").drop("conversation")
