import re

import pytest

from riskfold.llm.license_notices import NOTICES
from riskfold.llm.license_scan import NoticeIndex, notice_index, scan_licenses
from tests.llm.rows import ODD_TEXTS, frame, prose


PLACES = [0, 1, 2, 3, 57, 45_000]


@pytest.mark.parametrize("turn", range(len(PLACES)))
def test_notices_are_found_at_any_place(turn):
    for number in range(turn, len(NOTICES), len(PLACES)):
        license_name, notice = NOTICES[number]
        # Every notice once, and at each place notices from the whole list.
        before = PLACES[(number // len(PLACES) + turn) % len(PLACES)]
        text = f"{'filler ' * before}{notice.upper()}. {prose(number, 80)}"
        assert notice_index().matches(text) == [(license_name, before, 1.0)]


def test_all_documents_get_their_notices(spark):
    texts = [*ODD_TEXTS, *(prose(i, 300) for i in range(40))]
    marked = {len(texts) + i: [name] for i, (name, _) in enumerate(NOTICES)}
    texts += [f"{prose(i, 90)}\n{notice}.\n{prose(i, 30)}" for i, (_, notice) in enumerate(NOTICES)]
    marked[len(texts)] = ["MIT", "proprietary", "MIT"]
    texts.append(f"Released under the MIT License. All rights reserved. {prose(1, 60)} released under\nthe MIT license")
    got = {r["doc_id"]: [m["license"] for m in r["licenses"]] for r in scan_licenses(frame(spark, texts)).collect()}
    assert got == {i: marked.get(i, []) for i in range(len(texts))}


def test_changed_notices_need_most_of_their_words():
    notice = NOTICES[11][1]
    assert [m[0] for m in notice_index().matches(notice.replace("this software", "the software"))] == ["MIT"]
    assert notice_index().matches(" ".join(re.findall(r"\w+", notice)[::2])) == []


BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
* Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
* Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
NAMES = """* Neither the name of the University nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
GNU = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public
License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later
version. You should have received a copy of the GNU {}General Public License along with this program."""


@pytest.mark.parametrize(
    "text, names",
    [
        (BSD + "THIS SOFTWARE IS PROVIDED AS IS", ["BSD-2-Clause"]),
        (BSD + NAMES + "THIS SOFTWARE IS PROVIDED AS IS", ["BSD-3-Clause"]),
        ("Copyright (c) 2019, The Authors. All rights reserved.\n\n" + BSD, ["BSD-2-Clause"]),
        ("Copyright (c) 2019, The Authors. All rights reserved.", ["proprietary"]),
        (GNU.format("", "2", ""), ["GPL-2.0"]),
        (GNU.format("", "3", ""), ["GPL-3.0"]),
        (GNU.format("Affero ", "3", "Affero "), ["AGPL-3.0"]),
        (GNU.format("Lesser ", "2.1", "Lesser "), ["LGPL-2.1"]),
        ("It is licensed under the Apache License 2.0.", ["Apache-2.0"]),
        ("// SPDX-License-Identifier: BSL-1.0", ["BSL-1.0"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        ("See the text of the GNU General Public License for details.", []),
    ],
)
def test_usual_wordings_name_the_right_licence(text, names):
    assert [m[0] for m in notice_index().matches(text)] == names


def test_notices_of_three_words_are_retrieved():
    notices = [(str(i), f"alpha{i} beta{i} gamma{i}") for i in range(400)]
    index = NoticeIndex(notices)
    found = [index.matches(f"{prose(i, 40)} {notice} {prose(i + 1, 40)}") for i, (_, notice) in enumerate(notices)]
    assert [[m[0] for m in matches] for matches in found] == [[name] for name, _ in notices]


def test_empty_table(spark):
    assert scan_licenses(frame(spark, [])).count() == 0
