from __future__ import annotations

from ledgerpulse.llm.licences import NOTICES, LicenceIndex, find_licences


def test_every_template_is_found_in_prose(words):
    index = LicenceIndex(NOTICES)
    for licence, texts in NOTICES.items():
        for text in texts:
            before = words(25)
            found = index.scan(f"{' '.join(before)}\n{text.upper()}\n{' '.join(words(25))}")
            assert [(n.licence, n.start) for n in found] == [(licence, 25)]
            assert found[0].dice == 1


def test_changed_notices_count_while_similar(words):
    index = LicenceIndex({"X": ("one two three four five six seven eight nine ten eleven",)})
    assert [n.dice for n in index.scan("one two three four five six seven eight nine ten twelve")] == [18 / 19]
    assert index.scan("one two three other five six seven other nine ten eleven") == []
    assert len(index.scan("one two three four five six seven eight nine ten eleven. " * 3)) == 3


def test_variants_and_versions_get_their_own_names():
    index = LicenceIndex(NOTICES)
    names = lambda text: [n.licence for n in index.scan(text)]
    start = """Copyright (c) 2020 Someone. Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce
        the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution. """
    third = """3. Neither the name of Some Company nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission. """
    end = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS"
    assert names(start + end) == ["BSD-2-Clause"]
    assert names(start + third + end) == ["BSD-3-Clause"]
    for version, found in (("1.1", ["Apache-1.1"]), ("2.0", ["Apache-2.0"]), ("7.3", [])):
        assert names(f"Licensed under the Apache License, Version {version}") == found
    assert names("Licensed under CC BY-SA 3.0. All rights reserved.") == ["CC-BY-SA-3.0", "All-Rights-Reserved"]
    assert names("Released under the ISC License.") == ["ISC"] and names("Released under the New License.") == []


def test_odd_rows_and_no_rows(spark, odd_documents, no_documents):
    found = find_licences(odd_documents).collect()
    assert len(found) == odd_documents.count() and all(r.notices == [] for r in found)
    assert find_licences(no_documents).count() == 0
    one = find_licences(spark.createDataFrame([(1, "Released under the MIT License.")], "doc_id long, text string")).first()
    assert [n.licence for n in one.notices] == ["MIT"]
