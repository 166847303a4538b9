"""Recognising licences by the sentences that state them.

Each known licence sentence, normalised to lower-case words, has an identifier.
Documents are normalised alike, so line breaks, comment marks and punctuation do not
matter, and searched for these sentences. The identifiers found, in order, are matched
against rules: a rule names a licence and the sentences that, one behind another,
establish it. Everything runs on the rows as they lie, with built-in functions and
without a shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.tables import table

# Identifiers of licence sentences, as published in the licences or their usual notices.
SENTENCES = {
    "mit-notice": "Released under the MIT License",
    "mit-notice-2": "Licensed under the MIT License",
    "mit-terms": "under the terms of the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of "
                 "this software and associated documentation files (the \"Software\"), to deal in "
                 "the Software without restriction, including without limitation the rights to "
                 "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
                 "the Software, and to permit persons to whom the Software is furnished to do so, "
                 "subject to the following conditions",
    "mit-condition": "The above copyright notice and this permission notice shall be included in "
                     "all copies or substantial portions of the Software",
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-notice-2": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-comply": "you may not use this file except in compliance with the License",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl2-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public "
                  "License version 2 as published by the Free Software Foundation",
    "gpl2-notice": "licensed under the GNU General Public License, version 2",
    "gpl2-notice-2": "under the terms of the GNU General Public License, version 2",
    "version-2": "version 2 of the License",
    "gpl-redistribute": "you can redistribute it and/or modify it under the terms of the GNU "
                        "General Public License as published by the Free Software Foundation, "
                        "either version 3 of the License, or (at your option) any later version",
    "gpl-terms": "you can redistribute it and/or modify it under the terms of the GNU General "
                 "Public License as published by the Free Software Foundation",
    "version-2-or-later": "either version 2 of the License, or (at your option) any later version",
    "version-2.1-or-later": "either version 2.1 of the License, or (at your option) any later "
                            "version",
    "version-3-or-later": "either version 3 of the License, or (at your option) any later version",
    "lgpl-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser "
                  "General Public License as published by the Free Software Foundation",
    "library-gpl-terms": "you can redistribute it and/or modify it under the terms of the GNU "
                         "Library General Public License as published by the Free Software "
                         "Foundation",
    "lgpl3-notice": "licensed under the GNU Lesser General Public License, version 3",
    "lgpl2.1-notice": "licensed under the GNU Lesser General Public License, version 2.1",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, "
                   "v. 2.0",
    "mpl2-notice-2": "Licensed under the Mozilla Public License, version 2.0",
    "mpl1.1-notice": "The contents of this file are subject to the Mozilla Public License Version "
                     "1.1",
    "cc0-notice": "Licensed under CC0 1.0",
    "cc0-waiver": "has waived all copyright and related or neighboring rights to",
    "unlicense-notice": "This is free and unencumbered software released into the public domain",
    "rights-reserved": "All rights reserved",
    "agpl-redistribute": "you can redistribute it and/or modify it under the terms of the GNU "
                         "Affero General Public License as published by the Free Software "
                         "Foundation, either version 3 of the License, or (at your option) any "
                         "later version",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose "
                  "with or without fee is hereby granted",
    "isc-grant-2": "Permission to use, copy, modify, and distribute this software for any purpose "
                   "with or without fee is hereby granted, provided that the above copyright notice "
                   "and this permission notice appear in all copies",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose "
                 "with or without fee is hereby granted, provided that the above copyright notice "
                 "and this permission notice appear in all copies",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including "
                  "commercial applications, and to alter it and redistribute it freely, subject to "
                  "the following restrictions",
    "boost-notice": "Distributed under the Boost Software License, Version 1.0",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-notice": "Licensed under CC BY 4.0",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without "
                 "modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this "
                  "list of conditions and the following disclaimer",
    "bsd-endorse": "may be used to endorse or promote products derived from this software without "
                   "specific prior written permission",
    "cc-by-name": "Creative Commons Attribution 4.0 International",
    "cc-by-sa-name": "Creative Commons Attribution-ShareAlike 4.0 International",
    "cc-by-nc-name": "Creative Commons Attribution-NonCommercial 4.0 International",
    # Headings of whole licence texts.
    "apache-title": "Apache License Version 2.0, January 2004",
    "gpl3-title": "GNU General Public License Version 3, 29 June 2007",
    "gpl2-title": "GNU General Public License Version 2, June 1991",
    "lgpl3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "lgpl2.1-title": "GNU Lesser General Public License Version 2.1, February 1999",
    "agpl3-title": "GNU Affero General Public License Version 3, 19 November 2007",
    "mpl2-title": "Mozilla Public License Version 2.0 1. Definitions",
    "epl2-title": "Eclipse Public License - v 2.0",
    "epl1-title": "Eclipse Public License - v 1.0",
    "boost-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "artistic2-title": "The Artistic License 2.0",
    "cc0-title": "CC0 1.0 Universal",
}

# Licences by SPDX identifier and the sentences that establish them, in this order. Where several
# rules fit at a place, the one of most sentences counts.
RULES = [
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-notice-2"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-notice-2", "apache-comply"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    ("GPL-3.0-or-later", ["gpl-redistribute"]),
    ("GPL-2.0-or-later", ["gpl-terms", "version-2-or-later"]),
    ("GPL-3.0-or-later", ["gpl-terms", "version-3-or-later"]),
    ("LGPL-2.0-or-later", ["library-gpl-terms", "version-2-or-later"]),
    ("LGPL-2.1-or-later", ["lgpl-terms", "version-2.1-or-later"]),
    ("LGPL-3.0-or-later", ["lgpl-terms", "version-3-or-later"]),
    ("LGPL-2.1-only", ["lgpl2.1-notice"]),
    ("LGPL-3.0-only", ["lgpl3-notice"]),
    ("AGPL-3.0-or-later", ["agpl-redistribute"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("MPL-2.0", ["mpl2-notice-2"]),
    ("MPL-1.1", ["mpl1.1-notice"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("Unlicense", ["unlicense-notice"]),
    ("LicenseRef-All-Rights-Reserved", ["rights-reserved"]),
    ("ISC", ["isc-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source"]),
    ("MIT", ["mit-terms"]),
    ("GPL-2.0-only", ["gpl2-terms"]),
    ("GPL-2.0-only", ["gpl2-notice"]),
    ("GPL-2.0-only", ["gpl2-notice-2"]),
    ("GPL-2.0-only", ["gpl-terms", "version-2"]),
    ("0BSD", ["0bsd-grant"]),
    ("ISC", ["isc-grant-2"]),
    ("CC-BY-4.0", ["cc-by-name"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-name"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-name"]),
    ("Apache-2.0", ["apache-title"]),
    ("GPL-3.0-only", ["gpl3-title"]),
    ("GPL-2.0-only", ["gpl2-title"]),
    ("LGPL-3.0-only", ["lgpl3-title"]),
    ("LGPL-2.1-only", ["lgpl2.1-title"]),
    ("AGPL-3.0-only", ["agpl3-title"]),
    ("MPL-2.0", ["mpl2-title"]),
    ("EPL-2.0", ["epl2-title"]),
    ("EPL-1.0", ["epl1-title"]),
    ("BSL-1.0", ["boost-title"]),
    ("Artistic-2.0", ["artistic2-title"]),
    ("CC0-1.0", ["cc0-title"]),
]

# Every licence named above can also be stated by its identifier.
for _name in sorted({name for name, _ in RULES if not name.startswith("LicenseRef")}):
    SENTENCES[f"spdx-{_name}"] = f"SPDX-License-Identifier: {_name}"
    RULES.append((_name, [f"spdx-{_name}"]))

# Comment marks that are words; all others vanish with the punctuation.
COMMENT_WORDS = r"(?im)^[ \t]*(rem|dnl)\b"
# "All rights reserved" in the copyright line above a grant takes nothing back from it.
RESERVED_ABOVE_GRANT = r" rights-reserved(?= (mit|isc|zlib|0?bsd)-grant(-2)? )"
DENIED = r"(?<!\bnot )(?<!\bnot licensed )(?<!\bnot licensed under )(?<!\bnot licensed under the )"
# Every known sentence contains one of these words, so other texts need no normalising.
CLUE = r"(?i)licen[sc]e|permi(t|ssion)|copyright|redistribut|reserved|unencumbered|commons|cc0"


def normalise(sentence: str) -> str:
    """Lower-case words of ASCII letters and digits, one blank apart."""
    return re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()


def _normalised(sentence: Column) -> Column:
    plain = F.regexp_replace(sentence, COMMENT_WORDS, "")
    return F.trim(F.regexp_replace(F.lower(plain), "[^a-z0-9]+", " "))


def scan_licenses(docs: DataFrame, text: str = "text",
                  sentences: dict[str, str] | None = None,
                  rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """``docs`` with ``license_sentences`` (identifiers in order) and ``licenses`` (distinct).

    Of rules that start at the same sentence, the longest holds; the next begins behind it.
    Texts that are null or name no licence get empty lists. ``sentences`` must contain a clue word; where
    one begins with another, the longer counts. One behind "not" states nothing.
    The two columns take the place of any so named.
    """
    sentences, rules = sentences or SENTENCES, rules or RULES
    known = F.create_map(*[F.lit(x) for i, s in sentences.items() for x in (normalise(s), i)])
    longest_first = sorted(map(normalise, sentences.values()), key=len, reverse=True)
    anywhere = rf"\b{DENIED}({'|'.join(longest_first)})\b"
    found = F.transform(F.regexp_extract_all(_normalised(F.col(text)), F.lit(anywhere), F.lit(1)),
                        lambda s: F.element_at(known, s))
    none = F.array().cast("array<string>")
    docs = docs.withColumn("license_sentences", F.when(F.col(text).rlike(CLUE), found)
                           .otherwise(none))
    sequence = F.regexp_replace(F.concat(F.lit(" "), F.array_join("license_sentences", " "),
                                         F.lit(" ")), RESERVED_ABOVE_GRANT, "")
    by_length = sorted({" ".join(ids): name for name, ids in rules}.items(), key=lambda x: -x[0].count(" "))
    named = F.create_map(*[F.lit(x) for ids, name in by_length for x in (ids, name)])
    fits = F.regexp_extract_all(sequence, F.lit(
        rf"(?<= )({'|'.join(re.escape(ids) for ids, _ in by_length)})(?= )"), F.lit(1))
    return docs.withColumn("licenses", F.when(
        F.size("license_sentences") > 0, F.array_distinct(F.transform(fits, lambda i: F.element_at(named, i))))
        .otherwise(none))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document states."""
    return scan_licenses(table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
