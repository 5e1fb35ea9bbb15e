from collections import Counter

from sunledger.llm.licence_rules import SENTENCES
from sunledger.llm.licences import scan_licences
from tests.llm.corpora import make_edge_case_rows, generate_text, table

# Synthetic notices based on the wording of the public licences.
BSD_2 = """/* Copyright (c) 2020 Example Ltd. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
ENDORSEMENT_CLAUSE = " * 3. Neither name may be used to endorse or promote products derived from this software.\n"
WARRANTY_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS".'
MIT_GRANT = "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software.\n"
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies.\n"
GPL = """# This program is free software: you can redistribute it and/or modify it under the terms of the
# GNU General Public License as published by the Free Software Foundation, either version 2 of the License,
# or (at your option) any later version."""
UNLICENSE = "This is free and unencumbered software released into the public domain."

CASES = [
    (BSD_2 + WARRANTY_DISCLAIMER, ["BSD-2-Clause"], "permissive"),
    (BSD_2 + ENDORSEMENT_CLAUSE + WARRANTY_DISCLAIMER, ["BSD-3-Clause"], "permissive"),
    (
        BSD_2 + ENDORSEMENT_CLAUSE + BSD_2,
        ["BSD-2-Clause", "BSD-3-Clause"],
        "permissive",
    ),
    (MIT_GRANT + MIT_NOTICE, ["MIT"], "permissive"),
    (MIT_NOTICE + MIT_GRANT, [], "unknown"),
    (GPL, ["GPL-2.0-or-later"], "copyleft"),
    (
        GPL.replace("General", "Lesser General").replace("2 of", "2.1 of"),
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("Distributed under GPLv2", ["GPL-2.0"], "copyleft"),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        'Licensed under the Apache License, Version 2.0 (the "License");',
        ["Apache-2.0"],
        "permissive",
    ),
    (
        f"{generate_text(1, 20_000)}\nRELEASED UNDER THE MIT LICENCE\n{generate_text(2, 9)}",
        ["MIT"],
        "permissive",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Available under a Creative Commons Attribution-ShareAlike 3.0 licence.",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "Code released under MIT. Text licensed under CC BY-NC-ND 4.0.",
        ["CC-BY-NC-ND-4.0", "MIT"],
        "restricted",
    ),
    (UNLICENSE, ["Unlicense"], "public_domain"),
    ("This work is governed by CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    ("Governed by the GPLv3.", ["GPL-3.0"], "copyleft"),
    ("Subject to the terms of the MPL 2.0.", ["MPL-2.0"], "copyleft"),
    ("Dedicated to the public\ndomain.", ["LicenseRef-Public-Domain"], "public_domain"),
    ("All rights reserved.", ["LicenseRef-All-Rights-Reserved"], "proprietary"),
    (
        "// SPDX-License-Identifier: (GPL-2.0+ OR MIT)\nint x;",
        ["GPL-2.0+", "MIT"],
        "copyleft",
    ),
    ("This is not licensed under the MIT License.", [], "none"),
    ("She studied at MIT and lost her driving licence under the bridge.", [], "none"),
]


def test_detects_licences_by_sentence_sequence(spark):
    results = sorted(
        scan_licences(
            table(spark, [(doc_id, case[0]) for doc_id, case in enumerate(CASES)])
        ).collect()
    )
    assert [(row.licences, row.category) for row in results] == [
        case[1:] for case in CASES
    ]
    assert (results[0].sentences[:2], results[0].unmatched) == (
        ["all_rights_reserved", "bsd_grant"],
        [],
    )
    assert results[4].unmatched == ["mit_notice", "mit_grant"]


def test_keyword_prefilter_does_not_drop_known_sentences(spark):
    # Synthetic notices: every prefix with every licence name, both on one line and with one word per line.
    verbs = ("Licensed", "Released", "Distributed", "Available", "Published")
    prefixes = [
        "Governed by",
        "Subject to the terms of the",
        *(f"{verb} under" for verb in verbs),
    ]
    licence_names = [
        "MIT",
        "ISC licence",
        "Simplified BSD",
        "New BSD",
        "Apache 2",
        "MPL",
        "GPL",
        "LGPL",
        "AGPL",
        "CC0",
    ]
    licence_names += [
        f"CC BY{terms}" for terms in ("", "-SA", "-ND", "-NC", "-NC-SA", "-NC-ND")
    ]
    texts = [
        *(case[0] for case in CASES),
        *(f"{prefix} {name}" for prefix in prefixes for name in licence_names),
        *(
            f"{dedication} the public domain"
            for dedication in (
                "Dedicated to",
                "Placed in",
                "Placed into",
                "Released into",
            )
        ),
        "Permission to use, copy, modify and distribute this software for any purpose with or without",
        "All advertising materials mentioning features or use of this software must display",
        "Permission is granted to anyone to use this software for any purpose, including commercial",
        "The origin of this software must not be misrepresented",
        "Anyone is free to copy, modify, publish, use, compile, sell or distribute this software",
    ]
    documents_df = table(
        spark, enumerate([*texts, *(text.replace(" ", "\n") for text in texts)])
    )
    unfiltered = sorted(scan_licences(documents_df, keywords=[""]).collect())
    assert {name for row in unfiltered for name in row.sentences} == set(SENTENCES)
    assert sorted(scan_licences(documents_df).collect()) == unfiltered


def test_edge_case_rows_have_no_licence(spark):
    results = scan_licences(table(spark, make_edge_case_rows())).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert all(row[1:] == ([], "none", [], []) for row in results)
    assert scan_licences(table(spark, [])).collect() == []


def test_scan_plan_has_no_shuffle_or_python_udf(spark, small_dir, capsys):
    scan_licences(spark.read.parquet(f"{small_dir}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert not any(node in plan for node in ["Exchange", "Python", "Arrow"])
