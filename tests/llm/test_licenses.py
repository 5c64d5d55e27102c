"""Licence sentences and rules on texts made up for the test."""

import textwrap

from payerlake.llm.license_rules import SENTENCES, TEXTS
from payerlake.llm.licenses import find_licenses


def test_rules_need_their_sentences_in_order(spark):
    grant, condition = (next(s for s, i in SENTENCES.items() if i == name) for name in ("mit-grant", "mit-condition"))
    texts = [None, "", f"{grant.upper()}:\nIn between.\n{condition}.", f"{condition}. {grant}.", "Text. Licensed under CC BY-NC 4.0. More\nReleased under the MIT License.", "Not released under the MIT License."]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.licenses for r in find_licenses(frame).collect()}
    assert got == {0: [], 1: [], 2: ["MIT"], 3: [], 4: ["MIT", "CC-BY-NC-4.0"], 5: []}
    assert find_licenses(frame.limit(0)).isEmpty()


def test_notices_of_common_licences_in_usual_wordings(spark):
    notices = {
        "This software is released under the MIT License.": ["MIT"],
        "The files are distributed under the terms of the 3-clause BSD license.": ["BSD-3-Clause"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
        "The owner licenses this file to You under the Apache License, Version 2.0 (the \"License\");": ["Apache-2.0"],
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.": ["GPL-2.0-or-later"],
        "You may use it under the GNU Lesser General Public License v2.1 only.": ["LGPL-2.1-only"],
        "Licensed under GPLv3+.": ["GPL-3.0-or-later"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
        "Available under the ISC licence, see the file for details.": ["ISC"],
        "The text is published under CC0 1.0 Universal.": ["CC0-1.0"],
        "This program is no longer licensed under the MIT License.": [],
        "The bridge is under repair and subject to the weather.": [],
    }
    frame = spark.createDataFrame(list(enumerate(notices)), "doc_id bigint, text string")
    assert {r.doc_id: r.licenses for r in find_licenses(frame).collect()} == dict(enumerate(notices.values()))


def test_every_licence_text_has_a_rule(spark):
    frame = spark.createDataFrame([(name, ". ".join(sentences)) for name, sentences in TEXTS.items() if name.endswith("-text")], "doc_id string, text string")
    assert find_licenses(frame).where("size(licenses) != 1").isEmpty()


def test_wrapped_texts_and_file_headers(spark):
    grant, condition = (TEXTS[name][0] for name in ("mit-grant", "mit-condition"))
    wrapped = "\n".join(["MIT License", "", "Copyright (c) 2020 A. Writer", *textwrap.wrap(f"{grant}:", 72), "", *textwrap.wrap(f"{condition}.", 72)])
    header = "Copyright 2020 A. Writer\nThis file is released under the terms of the GNU General\nPublic License, version 2.\n\nIt adds numbers."
    texts = {
        wrapped: ["MIT"],
        "\r\n".join(f" * {line}" for line in wrapped.split("\n")): ["MIT"],
        "\n".join(f"# {line}".rstrip() for line in header.split("\n")): ["GPL-2.0-only"],
        "A list of things\nReleased under the MIT License\nAnother line": ["MIT"],
        "This file is not\nreleased under the MIT License.": [],
    }
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.licenses for r in find_licenses(frame).collect()} == dict(enumerate(texts.values()))
