import pytest

from velozone.llm.licenses import RULES, SENTENCES, scan_licences

SCHEMA = "doc_id long, text string, licences int"
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."""
BSD = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""


def test_licences_of_texts(frame, spark):
    texts = {
        1: ("Some prose.\nReleased under the MIT License.\nMore prose.", ["MIT"], True),
        2: ("no full stop\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC"], False),
        3: ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"], False),
        4: ("Licensed under the Apache License,\n Version 2.0. Released under the MIT License.", ["Apache-2.0", "MIT"], True),
        5: (MIT, ["MIT"], True),
        6: (BSD, ["BSD-2-Clause"], True),
        7: (BSD + " * Neither the name of X nor Y may be used to endorse or promote products.", ["BSD-3-Clause"], True),
        8: ("// SPDX-License-Identifier: MPL-2.0\nint x;", ["mpl-2.0"], False),
        9: ("The driver has a licence and permission to park.", [], None),
        10: (None, [], None),
        11: ("", [], None),
        12: ("word " * 50000 + ". Released under the MIT License.", ["MIT"], True),
        13: ("This library is under the GNU General Public License; either version 2 of the License, or any later one.", ["GPL-2.0"], False),
    }
    rows = [(i, t, 5) for i, (t, _, _) in texts.items()] * 2
    out = scan_licences(frame(rows, SCHEMA))
    assert out.columns == ["doc_id", "text", "licences", "sentence_ids", "permissive"]
    got = out.collect()
    assert len(got) == 2 * len(texts)
    assert {r["doc_id"]: (r["licences"], r["permissive"]) for r in got} == {i: tuple(x[1:]) for i, x in texts.items()}
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert scan_licences(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_name_alone_is_found(frame):
    names = {"All rights reserved": "all rights reserved", "GPL v3": "GPL-3.0", "GPL 2": "GPL-2.0", "GNU GPL": "GPL", "AGPL": "AGPL", "LGPL": "LGPL",
             "Apache-2.0": "Apache-2.0", "2-clause BSD": "BSD", "CC BY-NC-ND": "CC-BY-NC-ND", "CC BY-NC-SA": "CC-BY-NC-SA", "CC BY-NC": "CC-BY-NC",
             "CC BY-ND": "CC-BY-ND", "CC BY-SA": "CC-BY-SA", "Creative Commons Attribution": "CC-BY", "CC0": "CC0-1.0", "MIT License": "MIT",
             "Mozilla Public License": "MPL", "Released into the public domain": "public domain"}
    rows = scan_licences(frame([(i, f"Some prose, {name}", 5) for i, name in enumerate(names)], SCHEMA)).collect()
    assert {r["doc_id"]: r["licences"] for r in rows} == {i: [licence] for i, licence in enumerate(names.values())}


def test_all_licences_of_a_sentence_are_found(frame):
    texts = {
        "Code is under the MIT License, text under CC BY-NC 4.0.": ["MIT", "CC-BY-NC"],
        "Licences\nApache-2.0\nGNU GPL v3\nCC0\nMozilla Public License": ["GPL-3.0", "Apache-2.0", "MPL", "CC0-1.0"],
        "Creative Commons Attribution-NonCommercial (CC BY-NC)": ["CC-BY-NC"],
        "The GNU General Public License (GPL v3)": ["GPL-3.0"],
        "Under the GNU General Public License as published, either version 3 of the License, or any later one.": ["GPL-3.0"],
        "SPDX-License-Identifier: MIT AND CC-BY-NC-4.0": ["mit", "cc-by-nc-4.0"],
        "# SPDX-License-Identifier: (MIT OR Apache-2.0) AND (GPL-2.0-only WITH Classpath-exception-2.0)\nand more": ["mit", "apache-2.0", "gpl-2.0-only"],
        "SPDX-License-Identifier: MIT\nand text under CC BY-NC": ["CC-BY-NC", "mit"],
        "SPDX-License-Identifier: MIT and more": ["mit"],
        "SPDX-License-Identifier: " + "MIT OR " * 20_000 + "ISC": ["mit", "isc"],
    }
    rows = scan_licences(frame([(i, text, 5) for i, text in enumerate(texts)], SCHEMA)).collect()
    assert {r["doc_id"]: r["licences"] for r in rows} == dict(enumerate(texts.values()))
    assert {r["doc_id"]: r["permissive"] for r in rows}[0] is False


def test_rules_use_known_sentences():
    known = {name for name, _ in SENTENCES}
    assert all(part in known for _, rule in RULES for part in rule.split(" * "))


def test_thousands_of_licence_sentences(frame, spark):
    grant = "Redistribution and use in source and binary forms, with or without modification, are permitted. "
    rest = "Redistributions of source code must retain the above copyright notice. " \
           "Redistributions in binary form must reproduce the above copyright notice. "
    texts = [grant * 20_000, grant + "All rights reserved. " * 20_000 + rest, "license neither the name of " * 20_000]
    rows = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licences for r in rows] == [[], ["BSD-2-Clause"], []]
    assert [len(r.sentence_ids) for r in rows] == [20_000, 20_003, 0]


@pytest.fixture(scope="module")
def verdicts():
    rest = "Redistributions of source code must retain the above copyright notice. Redistributions in binary form must reproduce the above copyright notice."
    return {
        f"Copyright X. All rights reserved. Redistribution and use in source and binary forms, with or without modification, are permitted. {rest}":
            (["BSD-2-Clause"], True),
        "SPDX-License-Identifier: CC-BY-4.0": (["cc-by-4.0"], True),
        "Creative Commons Attribution-Share Alike 3.0": (["CC-BY-SA"], False),
        "Under GPLv3": (["GPL-3.0"], False), "GPLv2 or later": (["GPL-2.0"], False), "LGPLv3": (["LGPL"], False),
        "License: MIT": (["MIT"], True), "MIT licence": (["MIT"], True), "License: Apache-2.0": (["Apache-2.0"], True),
        "Eclipse Public License 2.0": (["EPL"], False), "Boost Software License": (["BSL-1.0"], True),
        "GNU Free Documentation License": (["GFDL"], False),
        "see https://creativecommons.org/licenses/by-nc-sa/4.0/ for terms": (["CC-BY-NC-SA"], False),
        "https://creativecommons.org/licenses/by/4.0/": (["CC-BY"], True), "creativecommons.org/publicdomain/zero/1.0": (["CC0-1.0"], True),
        "cc\nby-nd": (["CC-BY-ND"], False),
        "SPDX-License-Identifier: MIT OR GPL-2.0-only": (["mit", "gpl-2.0-only"], True),
        "SPDX-License-Identifier: MIT AND GPL-2.0-only": (["mit", "gpl-2.0-only"], False),
        "SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND (ISC AND (Zlib OR MPL-2.0))": (["mit", "gpl-2.0-only", "isc", "zlib", "mpl-2.0"], True),
        "SPDX-License-Identifier: (MIT OR ISC) AND GPL-2.0-only WITH Classpath-exception-2.0": (["mit", "isc", "gpl-2.0-only"], False),
        "SPDX-License-Identifier: MIT AND GPL-2.0-only OR Apache-2.0": (["mit", "gpl-2.0-only", "apache-2.0"], True),
    }


def test_verdicts(frame, verdicts):
    rows = scan_licences(frame([(i, text, 5) for i, text in enumerate(verdicts)], SCHEMA)).collect()
    got = {list(verdicts)[r.doc_id]: (r.licences, r.permissive) for r in rows}
    assert got == verdicts
