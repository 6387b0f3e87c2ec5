"""Licence sentences and rules on small texts."""

from salarium.llm import licenses

GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
NOTICE = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
ENDORSEMENT = """
3. Neither the name of Example Labs nor the names of its contributors may be used
   to endorse or promote products derived from this software without specific
   prior written permission.
"""
CASES = {
    None: ([], []),
    "": ([], []),
    "A license to read. Licensed fishing.": ([], []),
    "text\nLicensed under the Apache License, Version 2.0.\nmore": (["Apache-2.0"], []),
    "Released under the MIT License. licensed UNDER cc by-nc 4.0.": (["CC-BY-NC-4.0", "MIT"], []),
    f"{GRANT}\n\n{NOTICE}": (["MIT"], ["MIT"]),
    f"{NOTICE}\n\n{GRANT}": ([], []),
    GRANT: ([], []),
    "This project is licensed under the MIT License.": (["MIT"], []),
    "Released under the MIT License\nSee the site\n\nLicensed under the Apache License,\nVersion 2.0.": (["Apache-2.0", "MIT"], []),
    "# SPDX-License-Identifier: GPL-2.0-or-later\nimport os": (["GPL-2.0"], []),
    "/* SPDX-License-Identifier: BSD-3-Clause */": (["BSD-3-Clause"], []),
    """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""": (["GPL-3.0"], []),
    """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""": (["LGPL-2.1"], []),
    """// This Source Code Form is subject to the terms of the Mozilla Public
// License, v. 2.0. If a copy of the MPL was not distributed with this
// file, You can obtain one at https://mozilla.org/MPL/2.0/.""": (["MPL-2.0"], []),
    """   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at""": (["Apache-2.0"], []),
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": (["CC-BY-SA-4.0"], []),
    """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""": (["ISC"], ["ISC"]),
    BSD: (["BSD-2-Clause"], ["BSD-2-Clause"]),
    BSD + ENDORSEMENT: (["BSD-3-Clause"], ["BSD-3-Clause"]),
    BSD + ENDORSEMENT + "\n\n" + BSD: (["BSD-2-Clause", "BSD-3-Clause"], ["BSD-2-Clause", "BSD-3-Clause"]),
    """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.

                            Preamble

  The GNU General Public License is a free, copyleft license for
software and other kinds of works.""": (["GPL-3.0"], ["GPL-3.0"]),
    "licence " + "a line without an end\n" * 20000: ([], []),
    "word " * 50000 + "\nReleased under the MIT License.": (["MIT"], []),
}


def test_rules(spark):
    docs = spark.createDataFrame([(t, 1) for t in CASES], "text string, licenses int")
    for r in licenses.find_licenses(docs).collect():
        assert (r.licenses, r.full_licenses) == CASES[r.text], (r.text or "")[:60]


def test_report_finds_every_licence_line(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    lines = {"Licensed under the Apache License, Version 2.0.": "Apache-2.0", "Released under the MIT License.": "MIT"}
    rows = licenses.license_report(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        for line, name in lines.items():
            assert (line in texts[r.doc_id].split("\n")) == (name in r.licenses.split(","))
