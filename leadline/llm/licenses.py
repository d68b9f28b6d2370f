"""Licence mentions in texts, by ordered signature rules.

A rule has a label, a tier and a pattern over the text's lower-case words with
one space between them.  A rule runs only where its keyword occurs.  Of
detections that overlap, one that lies within another of the same or a better
tier is dropped: a version's full name speaks for the bare name inside it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadline.llm.texts import let, lower_ascii

#: Phrases that always count, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Tiers: sentences of a licence's text or its notice, names with a version, bare names.
NOTICE, VERSION, NAME = range(3)
#: How sure a detection of each tier is.
CERTAINTY = [1.0, 0.9, 0.6]

#: Sentences that only occur in one licence or its notice: label, keyword, pattern.
NOTICES = [
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "mit", "(?:licensed|released|distributed) under the (?:terms of the )?mit licen[sc]e"),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", "neither the name of .{1,80}? may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display"),
    ("apache-2.0", "apache", "licensed under the apache licen[sc]e version 2 0"),
    ("apache-2.0", "apache", "you may not use this file except in compliance with the license .{0,80}?apache org"),
    ("apache-1.1", "apache", "this product includes software developed by the apache software foundation"),
    ("gpl", "redistribute", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute", "this library is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("zlib", "warranty", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("boost-1.0", "boost", "boost software license version 1 0"),
    ("wtfpl", "public license", "do what the fuck you want to public license"),
    ("boost-1.0", "permission", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("ofl", "font software", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("0bsd", "permission", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided"),
    ("postgresql", "written agreement", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("ncsa", "deal with", "to deal with the software without restriction"),
    ("busl-1.1", "non production", "make non production use of the licensed work"),
    ("sspl-1.0", "service source code", "you must make the service source code available"),
    ("mpl-1.1", "mozilla", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("cddl", "distribution", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("epl", "eclipse", "the accompanying program is provided under the terms of this eclipse public license"),
    ("agpl", "affero", "under the terms of the gnu affero general public license"),
    ("artistic", "package may be copied", "the intent of this document is to state the conditions under which a package may be copied"),
    ("openssl", "openssl", "this product includes software developed by the openssl project"),
    ("json", "good not evil", "the software shall be used for good not evil"),
    ("beerware", "this stuff", "as long as you retain this notice you can do whatever you want with this stuff"),
    ("public-domain", "public domain", "(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("proprietary", "rights reserved", "all rights reserved(?! (?:redistribution|permission|licen[sc]ed|released|distributed|use of this|this (?:software|program|library|file|source)) )"),
    ("proprietary", "confidential", "confidential and proprietary"),
    ("proprietary", "written permission", "may not be (?:reproduced|copied|distributed) .{0,60}?without .{0,30}?written permission"),
]

#: Names and versions of licences that come in several: label, keyword, name, versions.
FAMILIES = [
    ("gpl", "general public", "(?:gnu )?general public licen[sc]e", ["1", "2", "3"]),
    ("gpl", "gpl", "(?:gnu )?gpl", ["1", "2", "3"]),
    ("lgpl", "general public", "(?:gnu )?(?:lesser|library) general public licen[sc]e", ["2", "2.1", "3"]),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", ["2", "2.1", "3"]),
    ("agpl", "general public", "(?:gnu )?affero general public licen[sc]e", ["1", "3"]),
    ("agpl", "agpl", "(?:gnu )?agpl", ["1", "3"]),
    ("gfdl", "documentation", "(?:gnu )?free documentation licen[sc]e", ["1.1", "1.2", "1.3"]),
    ("apache", "apache", "apache(?: software)?(?: licen[sc]e)?", ["1.0", "1.1", "2.0"]),
    ("mpl", "mozilla", "mozilla public licen[sc]e", ["1.0", "1.1", "2.0"]),
    ("mpl", "mpl", "mpl", ["1.0", "1.1", "2.0"]),
    ("epl", "eclipse", "eclipse public licen[sc]e", ["1.0", "2.0"]),
    ("epl", "epl", "epl", ["1.0", "2.0"]),
    ("cddl", "distribution", "common development and distribution licen[sc]e", ["1.0", "1.1"]),
    ("cddl", "cddl", "cddl", ["1.0", "1.1"]),
    ("cpl", "common public", "common public licen[sc]e", ["1.0"]),
    ("eupl", "european union", "european union public licen[sc]e", ["1.0", "1.1", "1.2"]),
    ("eupl", "eupl", "eupl", ["1.0", "1.1", "1.2"]),
    ("artistic", "artistic", "artistic licen[sc]e", ["1.0", "2.0"]),
    ("afl", "academic", "academic free licen[sc]e", ["1.1", "1.2", "2.0", "2.1", "3.0"]),
    ("osl", "open software", "open software licen[sc]e", ["1.0", "2.0", "2.1", "3.0"]),
    ("ofl", "open font", "(?:sil )?open font licen[sc]e", ["1.0", "1.1"]),
    ("psf", "python", "python software foundation licen[sc]e", ["2"]),
    ("php", "php", "php licen[sc]e", ["3.0", "3.01"]),
    ("zpl", "zope", "zope public licen[sc]e", ["1.1", "2.0", "2.1"]),
    ("odbl", "database", "open (?:data commons open )?database licen[sc]e", ["1.0"]),
    ("sspl", "server side", "server side public licen[sc]e", ["1.0"]),
    ("sspl", "sspl", "sspl", ["1.0"]),
    ("busl", "business source", "business source licen[sc]e", ["1.1"]),
    ("busl", "busl", "busl", ["1.1"]),
    ("elastic", "elastic", "elastic licen[sc]e", ["2.0"]),
    ("upl", "universal permissive", "universal permissive licen[sc]e", ["1.0"]),
    ("lppl", "latex", "latex project public licen[sc]e", ["1.0", "1.1", "1.2", "1.3"]),
    ("ecl", "educational community", "educational community licen[sc]e", ["1.0", "2.0"]),
    ("cecill", "cecill", "cecill(?: licen[sc]e)?", ["1.0", "2.0", "2.1"]),
    ("mulanpsl", "mulan", "mulan ?(?:psl|permissive software licen[sc]e)", ["1.0", "2.0"]),
    ("0bsd", "0bsd", "0bsd", []),
    ("0bsd", "zero clause", "(?:bsd )?zero clause bsd(?: licen[sc]e)?", []),
    ("ms-pl", "microsoft", "microsoft public licen[sc]e", []),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[sc]e", []),
    ("mit", "mit", "mit licen[sc]e", []),
    ("isc", "isc", "isc licen[sc]e", []),
    ("zlib", "zlib", "zlib licen[sc]e", []),
    ("unlicense", "unlicense", "(?:the )?unlicense", []),
    ("bsd-2-clause", "bsd", "(?:2|two) clause bsd(?: licen[sc]e)?|bsd (?:2|two) clause(?: licen[sc]e)?|simplified bsd licen[sc]e", []),
    ("bsd-3-clause", "bsd", "(?:3|three) clause bsd(?: licen[sc]e)?|bsd (?:3|three) clause(?: licen[sc]e)?|new bsd licen[sc]e", []),
    ("bsd", "bsd", "bsd(?: style)? licen[sc]e", []),
]

#: Names above that also mean other things: what they must say where no version follows.
BARE = {
    "apache(?: software)?(?: licen[sc]e)?": "apache(?: software)? licen[sc]e",
    "mpl": "mpl licen[sc]e",
    "epl": "epl licen[sc]e",
}

#: Licences known by one name: label, keyword, pattern.
NAMED = [
    ("aal", "attribution assurance", "attribution assurance licen[sc]e"),
    ("abstyles", "abstyles", "abstyles licen[sc]e"),
    ("adsl", "amazon digital", "amazon digital services licen[sc]e"),
    ("aladdin", "aladdin", "aladdin free public licen[sc]e"),
    ("apl", "adaptive public", "adaptive public licen[sc]e"),
    ("apsl", "apple public", "apple public source licen[sc]e"),
    ("arphic", "arphic", "arphic public licen[sc]e"),
    ("bittorrent", "bittorrent", "bittorrent open source licen[sc]e"),
    ("borceux", "borceux", "borceux licen[sc]e"),
    ("bzip2", "bzip2", "bzip2(?: and libbzip2)? licen[sc]e"),
    ("c-uda", "computational use", "computational use of data agreement"),
    ("caldera", "caldera", "caldera licen[sc]e"),
    ("catosl", "computer associates", "computer associates trusted open source licen[sc]e"),
    ("cdla-permissive", "data license agreement", "community data license agreement permissive"),
    ("cdla-sharing", "data license agreement", "community data license agreement sharing"),
    ("cern-ohl", "open hardware", "cern open hardware licen[sc]e"),
    ("clarified-artistic", "clarified artistic", "clarified artistic licen[sc]e"),
    ("coil", "copyfree open", "copyfree open innovation licen[sc]e"),
    ("condor", "condor", "condor public licen[sc]e"),
    ("cpal", "common public attribution", "common public attribution licen[sc]e"),
    ("cpol", "code project", "code project open licen[sc]e"),
    ("cua-opl", "cua office", "cua office public licen[sc]e"),
    ("d-fsl", "deutsche freie", "deutsche freie software lizenz"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("doc", "ace tao", "ace tao ciao licen[sc]e"),
    ("drl", "detection rule", "detection rule licen[sc]e"),
    ("ecos", "ecos", "ecos licen[sc]e"),
    ("efl", "eiffel forum", "eiffel forum licen[sc]e"),
    ("egenix", "egenix", "egenix com public licen[sc]e"),
    ("entessa", "entessa", "entessa public licen[sc]e"),
    ("erlpl", "erlang public", "erlang public licen[sc]e"),
    ("etalab", "licence ouverte", "licence ouverte(?: open licence)?"),
    ("eudatagrid", "datagrid", "eu datagrid software licen[sc]e"),
    ("fair", "fair license", "fair license"),
    ("frameworx", "frameworx", "frameworx open licen[sc]e"),
    ("freetype", "freetype", "freetype(?: project)? licen[sc]e"),
    ("fsfap", "gnu all permissive", "gnu all permissive licen[sc]e"),
    ("giftware", "giftware", "giftware licen[sc]e"),
    ("glide", "3dfx glide", "3dfx glide(?: source code)?(?: general public)? licen[sc]e"),
    ("gsoap", "gsoap", "gsoap public licen[sc]e"),
    ("haskell-report", "haskell language report", "haskell language report licen[sc]e"),
    ("hippocratic", "hippocratic", "hippocratic licen[sc]e"),
    ("ibm-pl", "ibm public", "ibm public licen[sc]e"),
    ("imagemagick", "imagemagick", "imagemagick licen[sc]e"),
    ("imatix", "imatix", "imatix standard function library agreement"),
    ("info-zip", "info zip", "info zip licen[sc]e"),
    ("intel", "intel open source", "intel open source licen[sc]e"),
    ("interbase", "interbase", "interbase public licen[sc]e"),
    ("ipa", "ipa font", "ipa font licen[sc]e"),
    ("jasper", "jasper", "jasper licen[sc]e"),
    ("libtiff", "libtiff", "libtiff licen[sc]e"),
    ("liliq-p", "libre du qu", "licence libre du qu(?:e|é)bec permissive"),
    ("lpl", "lucent public", "lucent public licen[sc]e"),
    ("makeindex", "makeindex", "makeindex licen[sc]e"),
    ("miros", "miros", "miros licen[sc]e"),
    ("motosoto", "motosoto", "motosoto licen[sc]e"),
    ("multics", "multics", "multics licen[sc]e"),
    ("nasa", "nasa open source", "nasa open source agreement"),
    ("naumen", "naumen", "naumen public licen[sc]e"),
    ("netcdf", "netcdf", "netcdf licen[sc]e"),
    ("ngpl", "nethack", "nethack general public licen[sc]e"),
    ("nokia", "nokia open", "nokia open source licen[sc]e"),
    ("nosl", "netizen", "netizen open source licen[sc]e"),
    ("npl", "netscape public", "netscape public licen[sc]e"),
    ("nposl", "non profit open", "non profit open software licen[sc]e"),
    ("oclc", "oclc research", "oclc research public licen[sc]e"),
    ("odc-by", "open data commons", "open data commons attribution licen[sc]e"),
    ("ogl", "open government", "open government licen[sc]e"),
    ("ogtsl", "open group test", "open group test suite licen[sc]e"),
    ("oldap", "openldap", "openldap public licen[sc]e"),
    ("opl", "open public", "open public licen[sc]e"),
    ("opubl", "open publication", "open publication licen[sc]e"),
    ("oset", "oset", "oset public licen[sc]e"),
    ("parity", "parity", "parity public licen[sc]e"),
    ("polyform", "polyform", "polyform (?:noncommercial|small business|strict|shield|perimeter|free trial|internal use) licen[sc]e"),
    ("qpl", "q public", "q public licen[sc]e"),
    ("rpl", "reciprocal public", "reciprocal public licen[sc]e"),
    ("rpsl", "realnetworks", "realnetworks public source licen[sc]e"),
    ("rscpl", "ricoh", "ricoh source code public licen[sc]e"),
    ("sgi-b", "sgi free", "sgi free software licen[sc]e"),
    ("simpl", "simple public", "simple public licen[sc]e"),
    ("sissl", "sun industry", "sun industry standards source licen[sc]e"),
    ("spl", "sun public", "sun public licen[sc]e"),
    ("sugarcrm", "sugarcrm", "sugarcrm public licen[sc]e"),
    ("tcl", "tcl", "tcl tk licen[sc]e"),
    ("tmate", "tmate", "tmate open source licen[sc]e"),
    ("unicode", "unicode", "unicode licen[sc]e(?: agreement)?"),
    ("vostrom", "vostrom", "vostrom public licen[sc]e"),
    ("vsl", "vovida", "vovida software licen[sc]e"),
    ("w3c", "w3c", "w3c software(?: and document)?(?: notice and)? licen[sc]e"),
    ("watcom", "watcom", "sybase open watcom public licen[sc]e"),
    ("wxwindows", "wxwindows", "wxwindows library licen[sc]e"),
    ("xfree86", "xfree86", "xfree86 licen[sc]e"),
    ("xnet", "x net", "x net licen[sc]e"),
    ("zed", "zed license", "zed license"),
    ("zend", "zend", "zend(?: engine)? licen[sc]e"),
    ("zimbra", "zimbra", "zimbra public licen[sc]e"),
]

#: Short identifiers that are ordinary words or name other things too, so that they
#: count only where the text calls them a licence: label, keyword, pattern.
IDENTIFIERS = [
    ("mit", " mit ", "mit(?! 0 )"), ("mit-0", " mit 0 ", "mit 0"), ("isc", " isc ", "isc"), ("zlib", " zlib ", "zlib"),
    ("bsd", " bsd ", "bsd(?! [0-9])"), ("unlicense", " unlicense ", "unlicense"), ("wtfpl", " wtfpl ", "wtfpl"),
    ("ncsa", " ncsa ", "ncsa"), ("x11", " x11 ", "x11"), ("curl", " curl ", "curl"), ("openssl", " openssl ", "openssl"),
    ("postgresql", " postgresql ", "postgresql"), ("ruby", " ruby ", "ruby"), ("vim", " vim ", "vim"),
    ("json", " json ", "json"), ("ntp", " ntp ", "ntp"), ("hpnd", " hpnd ", "hpnd"), ("ijg", " ijg ", "ijg"),
    ("libpng", " libpng ", "libpng(?: 2 0)?"), ("icu", " icu ", "icu"), ("beerware", " beerware ", "beerware"),
    ("sleepycat", " sleepycat ", "sleepycat"), ("ms-pl", " ms pl ", "ms pl"), ("ms-rl", " ms rl ", "ms rl"),
    ("boost-1.0", " bsl 1 0 ", "bsl 1 0"), ("afl", " afl ", "afl"), ("osl", " osl ", "osl"), ("ofl", " ofl ", "ofl"),
    ("artistic", " artistic ", "artistic(?= licen[sc]e | [12] )"), ("psf", " psf ", "psf"), ("upl", " upl ", "upl"), ("ecl", " ecl ", "ecl"),
    ("blueoak-1.0.0", " blueoak ", "blueoak 1 0 0"), ("odbl", " odbl ", "odbl"), ("pddl", " pddl ", "pddl"),
]
#: What calls an identifier a licence: an SPDX line, also after others in it, "licensed under X" and "X licensed".
CALLED = ("spdx license identifier {0}|(?<=spdx license identifier [a-z0-9 ]{{1,60}} (?:or|and) ){0}"
          "|(?:licen[sc]ed|released|distributed|available) under (?:the )?(?:terms of the )?{0}(?: licen[sc]e)?|{0} licen[sc]ed")

#: Creative Commons terms: label, words and abbreviation; each in these versions.
CREATIVE = [
    ("cc-by", "attribution", "by"),
    ("cc-by-sa", "attribution share ?alike", "by sa"),
    ("cc-by-nc", "attribution non ?commercial", "by nc"),
    ("cc-by-nd", "attribution no ?deriv(?:ative)?s?(?: works)?", "by nd"),
    ("cc-by-nc-sa", "attribution non ?commercial share ?alike", "by nc sa"),
    ("cc-by-nc-nd", "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?", "by nc nd"),
]
CREATIVE_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]


@dataclass(frozen=True)
class Rule:
    label: str
    tier: int
    keyword: str
    pattern: str

    @property
    def says_licence(self) -> bool:
        """Whether every match has the word licence or license, as the pattern names it outside all groups."""
        plain, groups = self.pattern, 1
        while groups:
            plain, groups = re.subn(r"\([^()]*\)", "", plain)
        return "|" not in plain and "licen" in plain


def _versioned(name: str, version: str) -> str:
    """``name`` followed by a version as people write it: "v2", "version 2 0", "2 0 or later"."""
    whole = version.removesuffix(".0")
    digits = whole.replace(".", " ") + ("(?: 0)?" if "." not in whole else "")
    return f"(?:{name}) (?:version |v ?|ver )?{digits}(?! [0-9])(?: or (?:any )?later(?: version)?| only)?"


def rules() -> list[Rule]:
    """All rules, the surest first."""
    found = [Rule(label, NOTICE, keyword, pattern) for label, keyword, pattern in NOTICES]
    found += [Rule(label, NOTICE, keyword, CALLED.format(name)) for label, keyword, name in IDENTIFIERS]
    for label, keyword, name, versions in FAMILIES:
        found += [Rule(f"{label}-{v}", VERSION, keyword, _versioned(name, v)) for v in versions]
        found.append(Rule(label, NAME, keyword, BARE.get(name, name)))
    found += [Rule(label, NAME, keyword, pattern) for label, keyword, pattern in NAMED]
    for label, words, short in CREATIVE:
        for name, keyword in ((f"creative commons {words}(?: licen[sc]e)?", "creative commons"), (f"cc {short}", f"cc {short}")):
            found += [Rule(f"{label}-{v}", VERSION, keyword, _versioned(name, v)) for v in CREATIVE_VERSIONS]
            found.append(Rule(label, NAME, keyword, name))
    found.append(Rule("cc0-1.0", NAME, "cc0", "cc0(?: 1 0)?(?: universal)?"))
    return sorted(found, key=lambda rule: rule.tier)


def plain_words(text: Column) -> Column:
    """The text's words, lower-cased in A-Z, each between single spaces; one space if there are none."""
    words = F.trim(F.regexp_replace(lower_ascii(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    return F.when(words == "", " ").otherwise(F.concat(F.lit(" "), words, F.lit(" ")))


def places(text: Column, pattern: Column) -> Column:
    """First word and the word after the last of each match of ``pattern`` in ``plain_words``."""
    whole = F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )"))
    marked = F.split(F.trim(F.regexp_replace(text, whole, F.lit("\x01$0"))), " ")
    starts = F.filter(F.transform(marked, lambda w, i: F.when(F.startswith(w, F.lit("\x01")), i)), lambda i: i.isNotNull())
    sizes = F.transform(F.regexp_extract_all(text, whole, F.lit(0)), lambda m: F.size(F.split(m, " ")))
    return F.zip_with(starts, sizes, lambda start, n: F.struct(start.alias("start"), (start + n).alias("stop")))


def _detections(text: Column) -> Column:
    """What the rules find, ordered so that an interval comes after those that contain it."""
    def due(says_licence: bool) -> Column:
        known = F.array(*(F.struct(F.lit(r.label).alias("label"), F.lit(r.tier).alias("tier"), F.lit(r.keyword).alias("keyword"),
                                   F.lit(r.pattern).alias("pattern")) for r in rules() if r.says_licence == says_licence))
        return F.filter(known, lambda r: F.contains(text, r["keyword"]))

    run = F.when(F.contains(text, F.lit("licen")), F.concat(due(False), due(True))).otherwise(due(False))
    found = F.flatten(F.transform(run, lambda r: F.transform(places(text, r["pattern"]), lambda p: F.struct(
        p["start"].alias("start"), (-p["stop"]).alias("end"), r["tier"].alias("tier"), r["label"].alias("label")))))
    return F.sort_array(found)


def _surviving(found: Column) -> Column:
    """Labels of the detections that no other of the same or a better tier contains, and the best tier."""
    tiers = range(len(CERTAINTY))
    start = F.struct(*(F.lit(0).alias(f"reach_{t}") for t in tiers), F.lit(len(CERTAINTY)).alias("best"),
                     F.array().cast("array<string>").alias("labels"))

    def step(state: Column, hit: Column) -> Column:
        stop = -hit["end"]
        inside = reduce(lambda a, b: a | b, [(hit["tier"] >= t) & (state[f"reach_{t}"] >= stop) for t in tiers])
        new = ~inside & ~F.array_contains(state["labels"], hit["label"])
        return F.struct(
            *(F.when(hit["tier"] == t, F.greatest(state[f"reach_{t}"], stop)).otherwise(state[f"reach_{t}"]).alias(
                f"reach_{t}") for t in tiers),
            F.when(inside, state["best"]).otherwise(F.least(state["best"], hit["tier"])).alias("best"),
            F.when(new, F.concat(state["labels"], F.array(hit["label"]))).otherwise(state["labels"]).alias("labels"))

    return F.aggregate(found, start, step, lambda s: F.struct(s["labels"].alias("labels"), s["best"].alias("best")))


def _labelled(found: Column, label: str) -> Column:
    return F.transform(found, lambda p: F.struct(F.lit(label).alias("label"), p["start"].alias("start")))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence mentions of every document.

    ``docs`` needs doc_id and text; other columns are ignored.  Result: doc_id,
    n_words, n_base (places of the fixed phrases), first_word and last_word
    (their smallest and largest start, from 0), base_labels and labels (arrays,
    distinct and sorted; labels adds the rules' to the phrases') and score, how
    sure the best detection is.  A NULL text has no words.  Repeated rows each
    get a result row.
    """
    words = docs.select("doc_id", plain_words(F.col("text")).alias("words"))
    keywords = sorted({"licen" if r.says_licence else r.keyword for r in rules()} | set(PHRASES))
    keywords = [k for k in keywords if not any(k != other and other in k for other in keywords)]
    gate = reduce(lambda a, b: a | b, [F.contains("words", F.lit(k)) for k in keywords])
    empty = F.array().cast("array<struct<label:string,start:int>>")
    phrases = F.flatten(F.array(*(_labelled(places(F.col("words"), F.lit(phrase)), label)
                                  for phrase, label in PHRASES.items())))
    none = F.lit(None).cast("struct<labels:array<string>,best:int>")
    seen = words.select(
        "doc_id", (F.octet_length("words") - F.octet_length(F.replace("words", F.lit(" "), F.lit(""))) - 1).cast(
            "long").alias("n_words"),
        F.when(gate, phrases).otherwise(empty).alias("base"),
        F.when(gate, _surviving(_detections(F.col("words")))).otherwise(none).alias("rules"))
    starts = F.transform("base", lambda p: p["start"])
    base_labels = F.sort_array(F.array_distinct(F.transform("base", lambda p: p["label"])))
    certainty = F.get(F.array(*map(F.lit, CERTAINTY)), F.col("rules.best"))
    return seen.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        base_labels.alias("base_labels"),
        F.sort_array(F.array_union(base_labels, F.coalesce("rules.labels", F.array().cast("array<string>")))).alias("labels"),
        F.greatest(F.coalesce(certainty, F.lit(0.0)), F.when(F.size("base") > 0, 0.5).otherwise(0.0)).alias("score"))
