"""Licence sentences and their order."""

from starmart.llm.licenses import SENTENCES, scan_licenses


def test_notices_sequences_and_odd_rows(spark):
    grant, condition = (s for s, i in SENTENCES.items() if i in ("mit-grant", "mit-condition"))
    wrapped = grant.replace(" ", "\n", 9)
    rows = {
        1: ("Some text\nReleased under the MIT License.\nmore", ["MIT"]),
        2: (f"{wrapped}:\n\n{condition.upper()}.", ["MIT"]),
        3: (f"{condition}. {grant}.", []),
        4: ("Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0.", ["Apache-2.0", "CC-BY-NC-4.0"]),
        5: ("This essay discusses the MIT License.", []),
        6: (None, []),
        7: ("", []),
        8: ("word " * 50000 + ".\nReleased under the MIT License.", ["MIT"]),
    }
    df = spark.createDataFrame([(i, t, "x") for i, (t, _) in rows.items()], "doc_id long, text string, licenses string")
    assert {r.doc_id: r.licenses for r in scan_licenses(df).collect()} == {i: want for i, (_, want) in rows.items()}
    assert scan_licenses(df.limit(0)).collect() == []


GPL = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
NAMES = """3. Neither the name of Example Inc. nor the names of its contributors may be used to
   endorse or promote products derived from this software without specific prior written permission.
"""
AS_IS = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""


def test_usual_wordings(spark):
    wanted = [
        ("This project is licensed under the MIT License.", ["MIT"]),
        ("This project is licensed under the MIT License - see the LICENSE.md file for details.", ["MIT"]),
        ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
        ("// SPDX-License-Identifier: MIT OR Apache-2.0\nint x;", ["Apache-2.0", "MIT"]),
        ("License: BSD 3-Clause", ["BSD-3-Clause"]),
        (GPL, ["GPL-2.0"]),
        ("# " + GPL.replace("\n", "\n# ").replace("; either version 2", ", either version 3"), ["GPL-3.0"]),
        (GPL.replace("General", "Lesser General").replace("version 2", "version 2.1"), ["LGPL-2.1"]),
        ("The code is released under the GPL.", ["GPL"]),
        (BSD + AS_IS, ["BSD-2-Clause"]),
        (BSD + NAMES + AS_IS, ["BSD-3-Clause"]),
        (
            "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
            "granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
            ["ISC"],
        ),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of", ["MPL-2.0"]),
        ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", ["CC0-1.0"]),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
        ("Text is available under the Creative Commons Attribution-ShareAlike 3.0 License;", ["CC-BY-SA-3.0"]),
        ("Except where noted, content is licensed under CC BY-SA 4.0.", ["CC-BY-SA-4.0"]),
        ("This project is not licensed under the MIT License.", []),
        ("The talk was given to MIT and published by Apache 2 fans.", []),
        ("a " * 100_000 + "is licensed under", []),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(wanted)], "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in scan_licenses(df).collect()}
    assert [found[i] for i in range(len(wanted))] == [w for _, w in wanted]
