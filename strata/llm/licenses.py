"""Licence notices in text, found by an exact set-similarity join against notice templates.

Texts are cut into overlapping blocks, each a set of words. Words are ordered by how many blocks of the whole corpus
hold them, rarest first. A block can only hold the needed share of a template's words if the two share one within
their first few (prefix filter), if the block has enough of them (length filter) and if enough can follow the first
shared one (positional filter); what remains is counted exactly, so no qualifying block is missed.
"""

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.common import per_text, written

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

#: Phrases whose consecutive words name a licence.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Licence notices as they are commonly printed.
TEMPLATES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0"),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0"),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-nc-sa", "Creative Commons Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivatives"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)

SCAN = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_base", T.LongType()),
    T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
    T.StructField("base", T.ArrayType(T.StringType())), T.StructField("blocks", T.ArrayType(T.ArrayType(T.IntegerType()))),
])


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


class Templates:
    """Notice templates as word sets over one small vocabulary, with the overlap that each needs."""

    def __init__(self, templates=TEMPLATES, threshold: float = 0.9):
        sets = [(label, words_of(text)) for label, text in templates]
        self.ids = {w: i for i, w in enumerate(sorted({w for _, words in sets for w in words}))}
        self.rows = [(label, sorted({self.ids[w] for w in words})) for label, words in sets]
        self.need = [math.ceil(threshold * len(ids) - 1e-9) for _, ids in self.rows]
        self.least = min(self.need)
        #: Blocks start every ``step`` words and are twice as long, so any notice lies whole in one.
        self.step = max(len(words) for _, words in sets)


def scanner(templates: Templates, phrases: dict[str, str]):
    """Function from texts to phrase places and to the blocks that hold enough template words to matter."""
    wanted = [(f" {phrase} ".encode(), label) for phrase, label in phrases.items()]

    def scan(text: str | None) -> tuple:
        words = words_of(text)
        line, places, base = b" " + b" ".join(words) + b" ", [], set()
        for phrase, label in wanted:
            word, last, at = 0, 0, line.find(phrase)
            while at >= 0:
                word += line.count(b" ", last, at)
                places.append(word)
                base.add(label)
                last, at = at, line.find(phrase, at + 1)
        blocks: dict[int, set[int]] = {}
        for i, w in enumerate(map(templates.ids.get, words)):
            if w is not None:
                blocks.setdefault(i // templates.step, set()).add(w)
        full = {frozenset(own | blocks.get(k + 1, set())) for k, own in blocks.items()}
        full |= {frozenset(blocks[k]) for k in blocks if k - 1 not in blocks}
        return (len(words), len(places), min(places, default=None), max(places, default=None), sorted(base), [sorted(b) for b in full if len(b) >= templates.least])

    return lambda: lambda texts: [scan(t) for t in texts]


def scan_licenses(docs: DataFrame, templates=TEMPLATES, threshold: float = 0.9, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Licence labels of every row of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, n_words, n_base (places of ``phrases``), first_word and last_word (of those places), base_labels,
    labels (with those of templates of which a block holds at least ``threshold`` of the distinct words; cc-by gives way
    to cc-by-nc, as any label does to one that restricts it further) and score: 1 for a phrase, else the largest share of a template found, 0 for none. Null and empty texts have no labels.
    """
    known = Templates(templates, threshold)
    scanned = written(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", per_text(scanner(known, phrases), SCAN)(F.col("text")).alias("s")), "license-blocks")
    blocks = scanned.select("row", F.explode("s.blocks").alias("block"))
    found = {r["w"]: r["n"] for r in blocks.select(F.explode("block").alias("w")).groupBy("w").agg(F.count("*").alias("n")).collect()}
    rank = {w: i for i, w in enumerate(sorted(known.ids.values(), key=lambda w: (found.get(w, 0), w)))}
    prefixes = []
    for k, (label, ids) in enumerate(known.rows):
        ordered = sorted(rank[w] for w in ids)
        prefixes += [(r, j, label, ordered, known.need[k]) for j, r in enumerate(ordered[:len(ordered) - known.need[k] + 1])]
    heads = docs.sparkSession.createDataFrame(prefixes, "word int, j int, label string, template array<int>, need int")
    ranks = F.array(*[F.lit(rank[w]) for w in sorted(rank)])
    ordered = blocks.select("row", F.array_sort(F.transform("block", lambda w: F.get(ranks, w))).alias("block"))
    starts = ordered.select("row", "block", F.posexplode(F.slice("block", F.lit(1), F.size("block") - known.least + 1)).alias("i", "word"))
    pairs = starts.join(F.broadcast(heads), "word").where(
        (F.size("block") >= F.col("need")) & (F.least(F.size("block") - F.col("i"), F.size("template") - F.col("j")) >= F.col("need")))
    shared = F.size(F.array_intersect("block", "template"))
    hits = pairs.where(shared >= F.col("need")).groupBy("row").agg(F.collect_set("label").alias("more"), F.max(shared / F.size("template")).alias("share"))
    more = F.coalesce("more", F.array().cast("array<string>"))
    # Restricted forms of a licence hold the words of the free one; their labels hold its parts.
    within = lambda label, other: (label != other) & (F.size(F.array_except(F.split(label, "-"), F.split(other, "-"))) == 0)
    strictest = F.filter(more, lambda label: ~F.exists(more, lambda other: within(label, other)))
    labels = F.array_sort(F.array_union("s.base", strictest))
    return scanned.join(hits, "row", "left").select(
        "doc_id", "s.n_words", "s.n_base", "s.first_word", "s.last_word", F.array_join("s.base", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"), F.when(F.col("s.n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
