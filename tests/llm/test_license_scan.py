from cinemill.llm import license_scan
from tests.llm.texts import ODD_TEXTS

SCHEMA = "doc_id long, text string, license string"
BSD_2 = """Copyright (c) 2020, A. Author
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.
"""
GPL_GRANT = """    Copyright (C) 2020  A. Author

    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.
"""
APACHE = """   Copyright 2020 A. Author

   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at

       http://www.apache.org/licenses/LICENSE-2.0

   Unless required by applicable law or agreed to in writing, software
   distributed under the License is distributed on an "AS IS" BASIS,
   WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
"""
#: The licences' usual notices, with an invented author, and the wordings of the rule that each one meets.
NOTICES = [
    ("Apache-2.0", ["apache-2.0-grant", "apache-2.0-use", "apache-2.0-copy-below"], APACHE),
    ("Apache-2.0", ["apache-2.0-grant", "apache-2.0-use", "apache-2.0-copy"], APACHE.replace("at\n\n", "at\n")),
    ("Apache-2.0", ["apache-2.0-grant"], "Licensed under the Apache License, Version 2.0 (the \"License\")."),
    ("Apache-2.0", ["apache-2.0-short"], "Licensed under the Apache License, Version 2.0."),
    ("MIT", ["mit-short"], "Released under the MIT License."),
    ("MIT", ["mit-licensed"], "Licensed under the MIT License."),
    ("MIT", ["mit-grant", "mit-notice"], """MIT License

Copyright (c) 2020 A. Author

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED.
"""),
    ("GPL-3.0", ["gpl-3.0-short"], "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", ["gpl-grant"], GPL_GRANT),
    ("GPL-3.0-or-later", ["gpl-grant", "gpl-warranty"], GPL_GRANT + """
    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.

    You should have received a copy of the GNU General Public License
    along with this program.  If not, see <https://www.gnu.org/licenses/>.
"""),
    ("CC-BY-NC-4.0", ["cc-by-nc-4.0-short"], "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", ["cc-by-4.0-short"], "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", ["cc-by-sa-4.0-short"], "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", ["cc-by-4.0-long"], "This work is licensed under a Creative Commons Attribution 4.0\nInternational License."),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"], BSD_2 + BSD_END),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"], BSD_2 + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
""" + BSD_END),
    ("Public-Domain", ["public-domain"], "This work has been placed in the public domain."),
]


def test_notices_are_found_in_order(spark):
    known = license_scan.SENTENCES
    texts = [
        f"Some prose.\n{known['mit-short']}.", f"a.\n\n{known['mit-grant']}\n\n{known['mit-notice'].upper()}. End.",
        f"{known['bsd-grant']} {known['bsd-source']}. {known['bsd-binary']}. {known['bsd-endorse']}.",
        f"{known['mit-notice']}. {known['mit-grant']}", "The MIT License is mentioned here.", f"{known['cc-by-4.0-short']}.\nText. {known['gpl-3.0-short']}.", *ODD_TEXTS,
    ]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], SCHEMA)
    found = sorted((r["doc_id"], r["license"]) for r in license_scan.scan_licenses(docs).collect())
    assert found == [(0, "MIT"), (1, "MIT"), (2, "BSD-3-Clause"), (5, "CC-BY-4.0"), (5, "GPL-3.0")]
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def test_every_rule_finds_its_usual_notice(spark):
    assert sorted((name, ids) for name, ids, _ in NOTICES) == sorted(license_scan.RULES)
    plain = [notice for _, _, notice in NOTICES]
    in_comments = [notice.replace("\n", "\n# ") for notice in plain]
    docs = spark.createDataFrame([(i, notice, None) for i, notice in enumerate(plain + in_comments)], SCHEMA)
    found = sorted((r["doc_id"], r["license"], r["sentence_ids"]) for r in license_scan.scan_licenses(docs).collect())
    assert found == [(i, name, ids) for i, (name, ids, _) in enumerate(NOTICES * 2)]


def test_part_of_a_wording_is_no_notice(spark):
    docs = spark.createDataFrame([(1, "This program is free software: try it. You may obtain a copy of the License at\n\nour office.", None)], SCHEMA)
    assert license_scan.scan_licenses(docs).count() == 0


def test_long_runs_of_marks_are_read_in_one_go(spark):
    texts = ["." * 1_000_000, ". " * 500_000, "\n.!" * 300_000 + f" {license_scan.SENTENCES['mit-short']}..."]
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], SCHEMA)
    assert [(r["doc_id"], r["license"]) for r in license_scan.scan_licenses(docs).collect()] == [(2, "MIT")]
