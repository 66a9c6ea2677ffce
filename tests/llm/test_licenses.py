"""License notices are found with their places, also when worded a little differently."""

from __future__ import annotations

from hirelake.llm.licenses import NOTICES, find_licenses

LONG = next(text for license, text in NOTICES if license == "BSD-3-Clause")


def test_notices_are_found_with_their_places(make_docs, odd_texts):
    changed = LONG.replace("source and binary", "source or binary").replace("permitted", "fully permitted")
    texts = ["é Released under the MIT License.", f"a. {changed} b", f"{LONG}\n{LONG}", "Licensed under the Foo License",
             "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0", *odd_texts]
    found = {r.doc_id: r.licenses for r in find_licenses(make_docs(texts)).collect()}
    named = {i: [(m.license, texts[i][m.start:m.end]) for m in rows] for i, rows in found.items() if rows}
    assert named == {0: [("MIT", "Released under the MIT License")], 1: [("BSD-3-Clause", changed)],
                     2: [("BSD-3-Clause", LONG)] * 2,
                     4: [("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
                         ("Apache-2.0", "Licensed under the Apache License, Version 2.0")]}
    assert 0.8 < found[1][0].coverage < 1 and found[0][0].coverage == 1


def test_related_licenses_are_told_apart(make_docs):
    gnu = ("This is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
           "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met:\n1. Redistributions of source code must retain the above copyright notice, this list "
           "of conditions and the following disclaimer.\n2. Redistributions in binary form must reproduce the above copyright "
           "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
           "with the distribution.\n")
    third = ("3. Neither the name of Example Works nor the names of its contributors may be used to endorse or promote products "
             "derived from this software without specific prior written permission.")
    isc = "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"
    texts = {
        gnu.format("General", "2"): "GPL-2.0", gnu.format("General", "3"): "GPL-3.0",
        gnu.format("Lesser General", "2.1"): "LGPL-2.1", gnu.format("Lesser General", "3"): "LGPL-3.0",
        gnu.format("Library General", "2"): "LGPL-2.0", gnu.format("Affero General", "3"): "AGPL-3.0",
        gnu.format("General", "9"): None, gnu.format("Affero General", "2"): None,
        bsd: "BSD-2-Clause", bsd + third: "BSD-3-Clause", bsd[:150]: "LicenseRef-BSD",
        isc + ".": "0BSD",
        isc + ", provided that the above copyright notice and this permission notice appear in all copies.": "ISC",
        "made available under the terms of the Eclipse Public License v2.0": "EPL-2.0",
        "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
        "commercial or non-commercial, and by any means.": "Unlicense",
        "under a Creative Commons Attribution 4.0 International License": "CC-BY-4.0",
        "under a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
    }
    found = {r.text: [match.license for match in r.licenses] for r in find_licenses(make_docs(list(texts))).collect()}
    assert found == {text: [license] if license else [] for text, license in texts.items()}


def test_everyday_statements_and_headings(make_docs):
    texts = {
        "// SPDX-License-Identifier: MIT": "MIT", "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause", "SPDX-License-Identifier: MIT-0": "MIT-0",
        "is licensed under the terms of the MIT license.": "MIT", "Licensed under the Apache License 2.0": "Apache-2.0",
        "licensed under GPLv3": "GPL-3.0", "licensed under the LGPLv3.": "LGPL-3.0",
        "Apache License\n   Version 2.0, January 2004\n http://www.apache.org/licenses/": "Apache-2.0",
        "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": "GPL-3.0",
        "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": "LGPL-3.0",
        "they asked whether the driver was licensed under the terms of the new law": None,
    }
    found = {r.text: [match.license for match in r.licenses] for r in find_licenses(make_docs(list(texts))).collect()}
    assert found == {text: [license] if license else [] for text, license in texts.items()}
    assert find_licenses(make_docs(["MIT"]).limit(0)).count() == 0
