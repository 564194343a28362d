"""Notice templates for common licences, each paired with its SPDX identifier.

A passage is assigned to its closest template, so each licence family must be complete: a missing variant would be
misclassified as a related one. Families are therefore generated programmatically.
"""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# The elements of the six Creative Commons licences, and the edition name of each version.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_EDITIONS = {"4.0": "International", "3.0": "Unported", "2.0": "Generic"}

# The GNU licences: name, version, and the date in the title.
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
}
_GNU_GRANT = "This program is free software: you can redistribute it and/or modify it under the terms of the"
_GNU_PUBLISHER = "as published by the Free Software Foundation"

# Names of the remaining licences as they appear in one-line notices.
_LICENSE_NAMES = {
    "MIT": "the MIT License",
    "ISC": "the ISC License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "MPL-2.0": "the Mozilla Public License 2.0",
    "CC0-1.0": "CC0 1.0",
    "Unlicense": "the Unlicense",
}

# Clauses used to assemble the BSD licence variants.
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution. """
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission. """
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
    particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
    indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
    substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any
    theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in
    any way out of the use of this software, even if advised of the possibility of such damage."""

# Titles, grant clauses and file headers of individual licences.
_LICENSE_TEXTS = (
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    ("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:

        The above copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    (
        "LGPL-3.0-only",
        """This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of
        the GNU General Public License, supplemented by the additional permissions listed below.""",
    ),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    (
        "CC0-1.0",
        """To the extent possible under law, the author has waived all copyright and related or neighboring rights to
        this work.""",
    ),
    (
        "CC0-1.0",
        """The person who associated a work with this deed has dedicated the work to the public domain by waiving all of
        his or her rights to the work worldwide under copyright law, including all related and neighboring rights, to
        the extent allowed by law.""",
    ),
    (
        "CC0-1.0",
        """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring
        rights to this software to the public domain worldwide.""",
    ),
)


def _creative_commons_templates():
    for code, name in _CC_ELEMENTS.items():
        yield f"CC-{code}-4.0", f"SPDX-License-Identifier: CC-{code}-4.0"
        for version, edition in _CC_EDITIONS.items():
            title = (
                name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")
            )
            yield f"CC-{code}-{version}", f"Licensed under CC {code} {version}."
            yield f"CC-{code}-{version}", f"Licensed under a Creative Commons {title} {version} {edition} License."


def _gnu_templates():
    for code, (name, version, date) in _GNU_LICENSES.items():
        only_id, or_later_id = f"{code}-only", f"{code}-or-later"
        or_later_clause = f"either version {version} of the License, or (at your option) any later version"
        yield only_id, f"{name} Version {version}, {date}"
        yield only_id, f"Licensed under the {name}, version {version}."
        yield only_id, f"{_GNU_GRANT} {name} version {version} {_GNU_PUBLISHER}."
        yield or_later_id, f"Licensed under the {name}, version {version} or later."
        yield or_later_id, f"{_GNU_GRANT} {name} {_GNU_PUBLISHER}, {or_later_clause}."
        yield from (
            (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
            for spdx_id in (only_id, or_later_id)
        )


TEMPLATES = (
    *_LICENSE_TEXTS,
    *((code, f"Licensed under {name}.") for code, name in _LICENSE_NAMES.items()),
    *((code, f"SPDX-License-Identifier: {code}") for code in _LICENSE_NAMES),
    *_creative_commons_templates(),
    *_gnu_templates(),
)
