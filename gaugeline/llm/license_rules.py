"""Recognising licences in documents by their sentences.

Known licence sentences are mapped to identifiers. A rule is a sequence of identifiers; it matches
a document whose known sentences have that sequence in them. Sentences that are not known may
stand in between. A match inside a longer one is not reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FSF = "as published by the free software foundation"
_GNU = "you can redistribute it and or modify it under the terms of the gnu"
_USE = "permission to use copy modify and"
_KEPT = "provided that the above copyright notice and this permission notice appear in all copies"
# Known sentences and clauses, in lower case and without marks but inner full stops. Those with
# "..." at the end are known by how they begin, whatever follows; the others only as a whole.
SENTENCES = {
    "A0": "apache license version 2.0 january 2004 ...",
    "A1": "licensed under the apache license version 2.0 ...",
    "A2": "you may not use this file except in compliance with the license",
    "A3": "you may obtain a copy of the license at http www.apache.org licenses license 2.0",
    "A4": "you may obtain a copy of the license at https www.apache.org licenses license 2.0",
    "M1": "released under the mit license",
    "M2": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "M3": "the software is provided as is without warranty of any kind express or implied ...",
    "M4": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
          "documentation files the software to deal in the software without restriction ...",
    "G1": "this work is licensed under the gnu general public license version 3",
    "G2": f"this program is free software {_GNU} general public license",
    "G3": f"{_GNU} general public license {_FSF} either version 3 of the license or at your option any later version",
    "G4": f"{_GNU} general public license {_FSF} either version 2 of the license or at your option any later version",
    "G5": f"{_GNU} lesser general public license {_FSF} either version 3 of the license or at your option any later version",
    "G6": f"{_GNU} lesser general public license {_FSF} either version 2.1 of the license or at your option any later version",
    "G7": f"{_GNU} affero general public license {_FSF} either version 3 of the license or at your option any later version",
    "T1": "gnu general public license version 1 february 1989 ...",
    "T4": "gnu library general public license version 2 june 1991 ...",
    "F2": "gnu free documentation license version 1.2 november 2002 ...",
    "F3": "gnu free documentation license version 1.3 3 november 2008 ...",
    "T2": "gnu general public license version 2 june 1991 ...",
    "T3": "gnu general public license version 3 29 june 2007 ...",
    "T5": "gnu lesser general public license version 3 29 june 2007 ...",
    "T6": "gnu lesser general public license version 2.1 february 1999 ...",
    "T7": "gnu affero general public license version 3 19 november 2007 ...",
    "C1": "licensed under cc by nc 4.0",
    "C2": "licensed under cc by 4.0",
    "C3": "this work is licensed under a creative commons attribution 4.0 international license",
    "C4": "this work is licensed under the creative commons attribution 4.0 international license",
    "C5": "this work is licensed under a creative commons attribution noncommercial 4.0 international license",
    "C6": "this work is licensed under the creative commons attribution noncommercial 4.0 international license",
    "B1": "redistribution and use in source and binary forms with or without modification are permitted",
    "B2": "redistribution and use in source and binary forms with or without modification are permitted provided that "
          "the following conditions are met",
    "B3": "neither the name of ...",
    "B4": "this software is provided by ...",
    "B5": "all advertising materials mentioning features or use of this software must display the following acknowledgement ...",
    "P1": "this source code form is subject to the terms of the mozilla public license v 2.0",
    "P2": "mozilla public license version 2.0 ...",
    "I0": f"{_USE} distribute this software for any purpose with or without fee is hereby granted",
    "I1": f"{_USE} or distribute this software for any purpose with or without fee is hereby granted {_KEPT}",
    "I2": f"{_USE} distribute this software for any purpose with or without fee is hereby granted {_KEPT}",
    "I3": f"{_USE} or distribute this software for any purpose with or without fee is hereby granted",
    "Z1": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it "
          "and redistribute it freely subject to the following restrictions",
    "S1": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
          "accompanying documentation covered by this license ...",
    "U1": "anyone is free to copy modify publish use compile sell or distribute this software ...",
    "D0": "cc0 1.0 universal ...",
    "R1": "all rights reserved",
}
# Licence and the sentences, in order, that show it. The texts of the GNU licences end with the
# notice to put into programs, which says nothing about the document itself.
RULES = (
    ("Apache-2.0", ("A0",)),
    ("Apache-2.0", ("A1",)),
    ("Apache-2.0", ("A1", "A2", "A3")),
    ("Apache-2.0", ("A1", "A2", "A4")),
    ("Apache-2.0", ("A2", "A3")),
    ("Apache-2.0", ("A2", "A4")),
    ("MIT", ("M1",)),
    ("MIT", ("M2", "M3")),
    ("MIT", ("M4",)),
    ("MIT", ("M4", "M3")),
    ("GPL-3.0", ("G1",)),
    ("GPL-3.0-or-later", ("G2",)),
    ("GPL-3.0-or-later", ("G3",)),
    ("GPL-2.0-or-later", ("G4",)),
    ("LGPL-3.0-or-later", ("G5",)),
    ("LGPL-2.1-or-later", ("G6",)),
    ("AGPL-3.0-or-later", ("G7",)),
    ("GPL-1.0", ("T1",)),
    ("LGPL-2.0", ("T4",)),
    ("GFDL-1.2", ("F2",)),
    ("GFDL-1.3", ("F3",)),
    ("GPL-2.0", ("T2",)),
    ("GPL-2.0", ("T2", "G4")),
    ("GPL-3.0", ("T3",)),
    ("GPL-3.0", ("T3", "G3")),
    ("LGPL-3.0", ("T5",)),
    ("LGPL-2.1", ("T6",)),
    ("LGPL-2.1", ("T6", "G6")),
    ("AGPL-3.0", ("T7",)),
    ("AGPL-3.0", ("T7", "G7")),
    ("GPL-2.0-or-later", ("G4", "T2")),
    ("GPL-3.0-or-later", ("G3", "T3")),
    ("LGPL-3.0-or-later", ("G5", "T5")),
    ("LGPL-2.1-or-later", ("G6", "T6")),
    ("AGPL-3.0-or-later", ("G7", "T7")),
    ("CC-BY-NC-4.0", ("C1",)),
    ("CC-BY-NC-4.0", ("C5",)),
    ("CC-BY-NC-4.0", ("C6",)),
    ("CC-BY-4.0", ("C2",)),
    ("CC-BY-4.0", ("C3",)),
    ("CC-BY-4.0", ("C4",)),
    ("BSD", ("B1", "M3")),
    ("BSD", ("B1",)),
    ("BSD", ("B2",)),
    ("BSD-2-Clause", ("B2", "B4")),
    ("BSD-3-Clause", ("B2", "B3")),
    ("BSD-3-Clause", ("B2", "B3", "B4")),
    ("BSD-4-Clause", ("B2", "B5", "B3")),
    ("BSD-4-Clause", ("B2", "B5", "B3", "B4")),
    ("MPL-2.0", ("P1",)),
    ("MPL-2.0", ("P2",)),
    ("ISC", ("I1",)),
    ("ISC", ("I2",)),
    ("0BSD", ("I0",)),
    ("0BSD", ("I3",)),
    ("Zlib", ("Z1",)),
    ("BSL-1.0", ("S1",)),
    ("Unlicense", ("U1",)),
    ("CC0-1.0", ("D0",)),
    ("all-rights-reserved", ("R1",)),
)
# Sentences that show a licence by themselves.
NOTICES = [
    ("MIT", "licensed under the mit license ..."),
    ("MIT", "this project is licensed under the mit license ..."),
    ("MIT", "the mit license mit"),
    ("MIT", "the mit license"),
    ("MIT", "mit license"),
    ("GPL-2.0-only", f"{_GNU} general public license version 2 {_FSF}"),
    ("GPL-2.0-only", f"{_GNU} general public license version 2 only {_FSF}"),
    ("GPL-2.0-only", f"{_GNU} general public license {_FSF} version 2 of the license"),
    ("GPL-3.0-only", f"{_GNU} general public license {_FSF} version 3 of the license"),
]
CREATIVE_COMMONS = {
    "BY-SA": "attribution sharealike",
    "BY-ND": "attribution noderivatives",
    "BY-NC-SA": "attribution noncommercial sharealike",
    "BY-NC-ND": "attribution noncommercial noderivatives",
}
for _terms, _words in CREATIVE_COMMONS.items():
    NOTICES += [(f"CC-{_terms}-4.0", f"licensed under cc {_terms.lower().replace('-', ' ')} 4.0")]
    NOTICES += [(f"CC-{_terms}-4.0", f"this work is licensed under {_a} creative commons {_words} 4.0 international license") for _a in ("a", "the")]
# Names in lines such as "SPDX-License-Identifier: MIT"; of several names in a line the first counts.
_NAMED = {name for name, _ in (*RULES, *NOTICES)} - {"BSD", "all-rights-reserved"} | {"LGPL-2.1-only", "LGPL-3.0-only", "AGPL-3.0-only"}
NOTICES += [(_name, f"spdx license identifier {_name.lower().replace('-', ' ')} ...") for _name in sorted(_NAMED)]
SENTENCES |= {f"N{k}": sentence for k, (_, sentence) in enumerate(NOTICES)}
RULES += tuple((name, (f"N{k}",)) for k, (name, _) in enumerate(NOTICES))
# Every rule has a sentence with one of these words, so texts without them need no normalising.
LIKELY = "(?i)licen[sc]e|permission|redistribut|warranty|reserved|anyone|cc0"


def known_sentences(text: Column) -> Column:
    """Identifiers of the licence sentences in a text, in order, as ``;A1;A2;``.

    A sentence starts and ends at a line feed or at a full stop, question or exclamation mark,
    colon or semicolon before white space, and may run over several lines. Case, spacing and other
    marks, such as those of program comments, don't matter.
    """
    names = {s.removesuffix(" ...").replace(".", " "): (i, s.endswith("...")) for i, s in SENTENCES.items()}
    # Longer ones come first, as a sentence can begin like another.
    known = "|".join(s.replace(" ", "[ |]") + ("(?=[ |])" if goes_on else "(?=[|])")
                     for s, (_, goes_on) in sorted(names.items(), key=lambda n: -len(n[0])))
    # Ends of lines and sentences become a bar, all else between words a space.
    ends = F.regexp_replace(F.lower(text), r"""[.!?:;](?=["')\]]{0,3}(?:\s|$))|\n""", "|")
    plain = F.regexp_replace(F.concat(F.lit("|"), ends, F.lit("|")), r"[^\p{L}\p{N}|]+", " ")
    found = F.regexp_extract_all(F.regexp_replace(plain, " ?[|][ |]*", "|"), F.lit(f"[|](?:{known})"), F.lit(0))
    table = F.expr(f"map({', '.join(f"'{s}', '{i}'" for s, (i, _) in names.items())})")
    ids = F.transform(found, lambda x: F.element_at(table, F.trim(F.translate(x, "|", " "))))
    return F.concat(F.lit(";"), F.array_join(ids, ";"), F.lit(";"))


def license_matches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each licence a document shows: id_col, license, sentences (the longest match).

    Null and empty texts show none. Repeated rows are reported as often as they occur.
    """
    rules = ", ".join(f"({len(ids)}, {-k}, '{name}', array{ids if len(ids) > 1 else f"('{ids[0]}')"})" for k, (name, ids) in enumerate(RULES))
    rules = f"CAST(array({rules}) AS array<struct<n: int, k: int, license: string, sentences: array<string>>>)"
    text = F.col(f"`{text_col}`")
    found = (docs.where(text.rlike(LIKELY)).select(F.col(id_col).alias("id"), F.explode(F.array(known_sentences(text))).alias("ids"))
             .where("ids <> ';;'"))
    hits = found.selectExpr("id", f"explode(array(filter({rules}, r -> instr(ids, concat(';', array_join(r.sentences, ';'), ';')) > 0))) AS hits")
    # A match inside a longer one, or with a longer one of the same licence, is not reported.
    longest = F.expr("""filter(hits, r -> NOT exists(hits, o -> o.n > r.n AND size(array_except(r.sentences, o.sentences)) = 0
                                                             OR o.license = r.license AND (o.n, o.k) > (r.n, r.k)))""")
    return (hits.select("id", F.explode(longest).alias("h"))
            .select(F.col("id").alias(id_col), "h.license", "h.sentences"))
