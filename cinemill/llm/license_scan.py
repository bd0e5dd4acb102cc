"""Finding licence notices by their sentences.

Texts and known wordings are cut into sentences in the same way.  Each sentence of a text is
normalised and looked up among those of the wordings, and the sequence found in a document is
matched against ordered rules.  A notice may be broken over lines or differ in case and punctuation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Identifier and wording of the known parts of notices, each of one sentence or several.
SENTENCES = {
    "apache-2.0-short": "Licensed under the Apache License, Version 2.0",
    "apache-2.0-grant": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-2.0-use": "you may not use this file except in compliance with the License",
    "apache-2.0-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-2.0-copy-below": "You may obtain a copy of the License at\n\nhttp://www.apache.org/licenses/LICENSE-2.0",
    "mit-short": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "gpl-3.0-short": "This work is licensed under the GNU General Public License, version 3",
    "gpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    "cc-by-nc-4.0-short": "Licensed under CC BY-NC 4.0",
    "cc-by-4.0-short": "Licensed under CC BY 4.0",
    "cc-by-sa-4.0-short": "Licensed under CC BY-SA 4.0",
    "cc-by-4.0-long": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "public-domain": "This work has been placed in the public domain",
}

#: Licence and the wordings that state it, in their order.
RULES = [
    ("Apache-2.0", ["apache-2.0-short"]),
    ("Apache-2.0", ["apache-2.0-grant", "apache-2.0-use", "apache-2.0-copy"]),
    ("Apache-2.0", ["apache-2.0-grant", "apache-2.0-use", "apache-2.0-copy-below"]),
    ("Apache-2.0", ["apache-2.0-grant"]),
    ("MIT", ["mit-short"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("GPL-3.0", ["gpl-3.0-short"]),
    ("GPL-3.0-or-later", ["gpl-grant"]),
    ("GPL-3.0-or-later", ["gpl-grant", "gpl-warranty"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4.0-short"]),
    ("CC-BY-4.0", ["cc-by-4.0-short"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4.0-short"]),
    ("CC-BY-4.0", ["cc-by-4.0-long"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("Public-Domain", ["public-domain"]),
]

#: A sentence ends at a line without letters and digits (blank, or only the mark of a comment), or
#: at a mark that a blank follows; a semicolon ends one too.
SENTENCE_END = r"[.!?;:]\s+|\n[^\p{L}\p{N}]*\n"


def normalised(text: Column) -> Column:
    """Lower case, with every run of other characters than letters and digits as one blank."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    sentences: dict[str, str] | None = None, rules: list[tuple[str, list[str]]] | None = None,
) -> DataFrame:
    """One row per document and notice: the id, ``license``, ``first_sentence`` (its place among
    the document's sentences, from 0), ``n_sentences`` of the matched rule and ``sentence_ids``, the
    rule's wordings.

    A rule matches where its sentences follow each other among the document's licence sentences;
    unknown sentences may stand between them.  Where several rules match from one sentence on,
    the longest counts, and a rule that lies inside a longer match is not reported again.  Null,
    empty and unmatched texts give no row.  Rows with equal ids are read as one document, with
    repeated sentences counted once; other columns are ignored.  The tables of sentences and
    rules are constants of the program and small enough to be sent to every task.
    """
    spark = docs.sparkSession
    sentences, rules = sentences or SENTENCES, rules or RULES
    parts = F.filter(F.transform(F.split("wording", SENTENCE_END), normalised), lambda part: part != "")
    wordings = spark.createDataFrame([*sentences.items()], "sentence_id string, wording string").select("sentence_id", parts.alias("parts"))
    parts_of = {row["sentence_id"]: row["parts"] for row in wordings.collect()}
    # Wordings may have sentences in common, so a sentence has one number wherever it stands.
    number = {part: n for n, part in enumerate(sorted({part for own in parts_of.values() for part in own}))}
    known = spark.createDataFrame([*number.items()], "sentence string, number int")
    numbered = [(name, ids, [number[part] for i in ids for part in parts_of[i]]) for name, ids in rules]
    wanted = spark.createDataFrame(
        [(name, ids, own[0], own) for name, ids, own in numbered], "license string, ids array<string>, head int, numbers array<int>"
    )
    # A sentence may go on in the next line, but a notice may also follow a line without a full stop.
    with_lines = F.when(
        F.col("sentence").contains("\n"), F.concat(F.array("sentence"), F.split("sentence", "\n"))
    ).otherwise(F.array("sentence"))
    found = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .select("id", F.posexplode(F.split("text", SENTENCE_END)).alias("place", "sentence"))
        .select("id", "place", F.posexplode(with_lines).alias("line", "sentence"))
        .withColumn("sentence", normalised(F.col("sentence")))
        .join(F.broadcast(known), "sentence")
        .groupBy("id", "place")
        .agg(F.array_sort(F.collect_set(F.struct("line", "number"))).alias("own"))
        # Lines count for themselves only where the whole sentence is not known.
        .withColumn("own", F.when(F.col("own")[0]["line"] == 0, F.slice("own", 1, 1)).otherwise(F.col("own")))
        .select("id", F.transform("own", lambda o: F.struct(F.col("place"), o["line"], o["number"])).alias("own"))
        .groupBy("id")
        .agg(F.array_sort(F.flatten(F.collect_list("own"))).alias("found"))
    )
    matches = (
        found.select("id", "found", F.posexplode("found").alias("k", "first"))
        .join(F.broadcast(wanted), F.col("first.number") == F.col("head"))
        .where(F.slice("found.number", F.col("k") + 1, F.size("numbers")) == F.col("numbers"))
        .groupBy("id", "k", "first")
        .agg(F.max(F.struct(F.size("numbers").alias("n"), "license", "ids")).alias("rule"))
        .groupBy("id")
        .agg(F.array_sort(F.collect_list(F.struct("k", "first.place", "rule"))).alias("matches"))
    )
    outer = F.filter("matches", lambda m: ~F.exists(
        "matches", lambda o: (o["k"] < m["k"]) & (o["k"] + o["rule"]["n"] >= m["k"] + m["rule"]["n"])
    ))
    return matches.select("id", F.explode(outer).alias("m")).select(
        F.col("id").alias(id_col), F.col("m.rule.license").alias("license"), F.col("m.place").alias("first_sentence"),
        F.col("m.rule.n").alias("n_sentences"), F.col("m.rule.ids").alias("sentence_ids"),
    )
