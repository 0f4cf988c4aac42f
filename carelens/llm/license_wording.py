"""The wording of common public licenses and the names that they go by, as markup.

``WHOLE`` has all mandatory words of each license; titles, holders' names and clause
numbers that vary may be left out or replaced.  ``NAMED`` has short notices that name one.
The terms of the longer licenses are in ``license_texts``, one file per label.
"""

from __future__ import annotations

import re
from importlib.resources import files
from itertools import product

LONG = ("apache-2", "gpl-2", "gpl-3", "lgpl-2.1", "lgpl-3", "mpl-2")

MIT = """
permission is hereby granted free of charge to any person obtaining a copy of this software
and associated documentation files the software to deal in the software without restriction
including without limitation the rights to use copy modify merge publish distribute
sublicense and or sell copies of the software and to permit persons to whom the software is
furnished to do so subject to the following conditions the above copyright notice and this
permission notice [including the next paragraph] shall be included in all copies or
substantial portions of the software the software is provided as is without warranty of any
kind express or implied including but not limited to the warranties of merchantability
fitness for a particular purpose and noninfringement in no event shall {1-12} be liable for
any claim damages or other liability whether in an action of contract tort or otherwise
arising from out of or in connection with the software or the use or other dealings in the
software
"""
BSD = """
redistribution and use in source and binary forms with or without modification are permitted
provided that the following conditions are met [1] [a] redistributions of source code must
retain the above copyright notice this list of conditions and the following disclaimer
[2] [b] redistributions in binary form must reproduce the above copyright notice this list of
conditions and the following disclaimer in the documentation and or other materials provided
with the distribution [[3] [c] neither the name of {1-12} nor the names of {0-4} contributors
may be used to endorse or promote products derived from this software without specific prior
written permission] this software is provided by {1-12} as is and any express or implied
warranties including but not limited to the implied warranties of merchantability and fitness
for a particular purpose are disclaimed in no event shall {1-12} be liable for any direct
indirect incidental special exemplary or consequential damages including but not limited to
procurement of substitute goods or services loss of use data or profits or business
interruption however caused and on any theory of liability whether in contract strict
liability or tort including negligence or otherwise arising in any way out of the use of this
software even if advised of the possibility of such damage
"""
ISC = """
permission to use copy modify and or distribute this software for any purpose with or without
fee is hereby granted provided that the above copyright notice and this permission notice
appear in all copies the software is provided as is and {1-12} disclaims all warranties with
regard to this software including all implied warranties of merchantability and fitness in no
event shall {1-12} be liable for any special direct indirect or consequential damages or any
damages whatsoever resulting from loss of use data or profits whether in an action of contract
negligence or other tortious action arising out of or in connection with the use or
performance of this software
"""


def _long_text(label: str) -> str:
    text = files("carelens.llm").joinpath("license_texts", f"{label}.txt").read_text("utf-8")
    return " ".join(re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower()))


WHOLE = (("mit", MIT), ("bsd", BSD), ("isc", ISC),
         *((label, _long_text(label)) for label in LONG))

PUBLISHED = "[as published by the free software foundation] [either] [v] [version]"
GNU = tuple(
    (f"{short}-{label}", f"gnu {name}general public license {PUBLISHED} {version}")
    for short, name, versions in (
        ("gpl", "", {"2": "2", "3": "3"}), ("agpl", "affero ", {"3": "3"}),
        ("lgpl", "lesser ", {"2.1": "2 1", "3": "3"}))
    for label, version in versions.items())

NC = ("noncommercial", "non commercial")
SA = ("sharealike", "share alike")
ND = ("noderivatives", "noderivs", "no derivatives", "no derivs")
RELEASE = "[1 0] [2 0] [2 5] [3 0] [4 0] [generic] [unported] [international] [public] license"
CREATIVE_COMMONS = (
    ("cc-by", f"creative commons attribution {RELEASE}"),
    *((label, f"[creative commons] attribution {' '.join(terms)} {RELEASE}")
      for label, parts in (("cc-by-nc", (NC,)), ("cc-by-sa", (SA,)), ("cc-by-nd", (ND,)),
                           ("cc-by-nc-sa", (NC, SA)), ("cc-by-nc-nd", (NC, ND)))
      for terms in product(*parts)))

NAMED = (
    ("apache-2", "apache license [version] 2 0"),
    ("mpl-2", "mozilla public license [v] [version] 2 0"),
    *GNU, *CREATIVE_COMMONS,
    ("all-rights-reserved", "copyright [c] {1-8} all rights reserved"),
)
