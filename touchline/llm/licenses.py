"""Find licence notices by the Dice coefficient of their word pairs.

Lines and paragraphs are lower-cased, stripped of punctuation and compared
with notice templates: twice the number of shared word pairs over the sum of
both numbers.  A passage much shorter or longer than a template cannot reach
the threshold, nor can one without any of the templates' telling words, so most
text is ruled out before any pair is looked up.

A notice may also stand inside a longer passage or run over comment lines.  So
every stretch of words as long as a template is compared as well, wherever it
begins with one of the template's pairs.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

THRESHOLD = 0.8

#: Customary notices by SPDX identifier; a licence may have several wordings.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-2.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
]


def word_pairs(text: Column, distinct: bool = True) -> Column:
    """Pairs of neighbouring words of the normalised text, each once or all in order."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")

    def pairs(w: Column) -> Column:
        count = F.greatest(F.size(w) - 1, F.lit(0))
        found = F.zip_with(F.slice(w, 1, count), F.slice(w, 2, count), lambda a, b: F.concat(a, F.lit(" "), b))
        return F.array_distinct(found) if distinct else found

    return F.transform(F.array(words), pairs)[0]  # through an array, so that the words are split once


def passages(text: Column) -> Column:
    """The lines of a text, and those paragraphs that span several lines."""
    paragraphs = F.filter(F.split(text, r"\n[ \t\r]*\n"), lambda p: F.contains(F.trim(p), F.lit("\n")))
    return F.concat(F.split(text, "\n"), paragraphs)


def telling_words(pairs_of_templates: list[list[str]], reach: float) -> list[tuple[str, ...]]:
    """Word groups of which every passage similar to some template holds at least one whole.

    A passage that reaches the threshold shares at least ``reach`` of a
    template's pairs, so it cannot avoid all pairs of a large enough subset.
    A long word stands for its pairs, short words count only together.
    """
    groups: list[tuple[str, ...]] = []
    for pairs in sorted(pairs_of_templates, key=len):
        split = [sorted(p.split(" "), key=len, reverse=True) for p in pairs]
        needed = len(pairs) - math.ceil(reach * len(pairs) - 1e-9) + 1
        met = lambda words: any(set(g) <= set(words) for g in groups)
        for words in sorted(split, key=lambda w: (not met(w), -len(w[0]), w))[:needed]:
            if not met(words):
                groups.append((words[0],) if len(words[0]) > 6 else tuple(words))
    return groups


def _holds_any(text: Column, groups: list[tuple[str, ...]]) -> Column:
    def test(lower: Column) -> Column:
        return reduce(or_, (reduce(and_, (F.contains(lower, F.lit(w)) for w in group)) for group in groups))

    return F.exists(F.array(F.lower(text)), test)  # through an array, so that the text is lower-cased once


def _stretches(rows: DataFrame, index: DataFrame, longest: int, threshold: float) -> DataFrame:
    """Per row and licence: stretches of template length that match and do not overlap, the most similar first."""
    hits = rows.select("_id", "row", F.posexplode(word_pairs(F.col("text"), distinct=False)).alias("start", "pair")).join(F.broadcast(index), "pair")
    ahead = Window.partitionBy("row", "template").orderBy("start").rangeBetween(0, longest - 1)
    hits = hits.withColumn("near", F.count(F.lit(1)).over(ahead)).withColumn("ahead", F.when(
        F.col("near") >= threshold / (2 - threshold) * F.col("template_size"), F.collect_list(F.struct("start", "pair")).over(ahead)))
    hits = hits.where("ahead is not null").withColumn("own", F.filter("ahead", lambda h: h["start"] < F.col("start") + F.col("template_length")))
    hits = hits.withColumn("common", F.size(F.array_distinct(F.transform("own", lambda h: h["pair"]))))
    size = F.col("template_length") - F.size("own") + F.col("common")
    hits = hits.withColumn("dice", 2 * F.col("common") / (size + F.col("template_size"))).where(F.col("dice") >= threshold)
    match = F.struct((-F.col("dice")).alias("less"), "license", "start", (F.col("start") + F.col("template_length")).alias("end"))
    ranked = hits.groupBy("_id", "row").agg(F.array_sort(F.collect_list(match)).alias("ranked"))
    apart = F.aggregate("ranked", F.slice("ranked", 1, 0), lambda kept, m: F.when(
        F.exists(kept, lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"])), kept).otherwise(F.concat(kept, F.array(m))))
    return ranked.select("_id", "row", F.inline(apart)).groupBy("_id", "row", "license").agg(
        F.count(F.lit(1)).alias("notices"), F.max(-F.col("less")).alias("dice"))


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = THRESHOLD,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licences that each row of ``docs`` states: id, ``license``, ``notices`` and the best ``dice``.

    ``notices`` counts matching passages or matching stretches of words,
    whichever are more; one notice can be both.

    Rows without a notice, null and empty texts among them, give no row.  Of
    several templates a passage counts for the most similar one, ties by name.
    Rows that repeat an id are reported together, once per licence.
    """
    spark = docs.sparkSession
    listed = F.array(*(F.struct(F.lit(i).alias("template"), F.lit(a).alias("license"), F.lit(b).alias("notice")) for i, (a, b) in enumerate(templates)))
    known = spark.range(1).select(F.inline(listed)).select(
        "template", "license", word_pairs(F.col("notice")).alias("pairs"), F.size(word_pairs(F.col("notice"), distinct=False)).alias("template_length")).withColumn("size", F.size("pairs"))
    stated = known.select("pairs", "template_length").collect()
    notices = [r["pairs"] for r in stated]
    sizes = list(map(len, notices))
    reach = threshold / (2 - threshold)  # least ratio of sizes that allows the threshold
    telling = telling_words(notices, reach)
    index = known.select("template", "license", "template_length", F.col("size").alias("template_size"), F.explode("pairs").alias("pair"))

    rows = docs.select(docs[id_column].alias("_id"), F.monotonically_increasing_id().alias("row"), docs[text_column].alias("text"))
    rows = rows.where(_holds_any(F.col("text"), telling))
    found = rows.select("_id", "row", F.posexplode(passages(F.col("text"))).alias("passage", "line")).where(_holds_any(F.col("line"), telling))
    found = found.select("_id", "row", "passage", word_pairs(F.col("line")).alias("pairs")).withColumn("size", F.size("pairs"))
    found = found.where(F.col("size").between(int(min(sizes) * reach), int(max(sizes) / reach) + 1))
    found = found.select("_id", "row", "passage", "size", F.explode("pairs").alias("pair")).join(F.broadcast(index), "pair")
    found = found.where(F.least("size", "template_size") >= reach * F.greatest("size", "template_size"))
    shared = found.groupBy("_id", "row", "passage", "size", "template", "license", "template_size").agg(F.count(F.lit(1)).alias("common"))
    shared = shared.withColumn("dice", 2 * F.col("common") / (F.col("size") + F.col("template_size"))).where(F.col("dice") >= threshold)
    best = shared.groupBy("_id", "row", "passage").agg(F.min(F.struct((-F.col("dice")).alias("less"), "license")).alias("best"))
    whole = best.groupBy("_id", "row", F.col("best.license").alias("license")).agg(F.count(F.lit(1)).alias("notices"), F.max(-F.col("best.less")).alias("dice"))
    found = whole.unionByName(_stretches(rows, index, max(r["template_length"] for r in stated), threshold))
    found = found.groupBy("_id", "row", "license").agg(F.max("notices").alias("notices"), F.max("dice").alias("dice"))
    return found.groupBy("_id", "license").agg(F.sum("notices").alias("notices"), F.max("dice").alias("dice")).withColumnRenamed("_id", id_column)
