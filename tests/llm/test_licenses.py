"""Licence markers of source files and packages."""

from __future__ import annotations

from leadline.llm import licenses

MENTIONS = {
    "// SPDX-License-Identifier: MIT": ["mit"], "# SPDX-License-Identifier: ISC": ["isc"],
    "SPDX-License-Identifier: Zlib": ["zlib"], "SPDX-License-Identifier: MIT OR Apache-2.0": ["apache-2.0", "mit"],
    "SPDX-License-Identifier: Apache-2.0 OR MIT": ["apache-2.0", "mit"], "SPDX-License-Identifier: 0BSD": ["0bsd"],
    "This package is MIT licensed.": ["mit"], "The code is licensed under MIT.": ["mit"],
    "Server Side Public License, version 1": ["sspl-1.0"], "BUSL-1.1": ["busl-1.1"],
    "Apache 2.0": ["apache-2.0"], "see the Apache Software License": ["apache"], "Artistic License 2.0": ["artistic-2.0"],
    "under the MPL license": ["mpl"], "Sun Public License": ["spl"], "Copyright 2020. All rights reserved.": ["proprietary"],
    "(c) X. All rights reserved. Redistribution and use in source and binary forms, with or without modification, are permitted":
        ["bsd"],
    "Apache Spark reads it": [], "the Apache helicopter": [], "Apache 2.4.1 serves it": [], "import matplotlib as mpl": [],
    "released under the artistic direction of a friend": [], "the EPL season": [],
    "Wir kommen mit dem Zug; curl and zlib are installed": [],
}


def test_markers(spark):
    docs = spark.createDataFrame(list(enumerate(MENTIONS)), "doc_id long, text string")
    found = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(docs).collect()}
    assert [found[i] for i in range(len(MENTIONS))] == list(MENTIONS.values())


def test_rules_are_many_without_their_versions():
    known = [r for r in licenses.rules() if r.tier != licenses.VERSION]
    assert len(known) > 200 and len({(r.label, r.pattern) for r in known}) == len(known)
