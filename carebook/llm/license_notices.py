"""Public licence notices by licence identifier: short references, standard headers and grants.

A sentence that serves several licences or versions is written once.
"""

from __future__ import annotations

_LEADS = ("Licensed under", "Released under", "Distributed under", "Available under")

#: Names as they follow a lead, as in "Licensed under the MIT License."
_NAMES = (
    ("MIT", "the MIT License"), ("ISC", "the ISC License"), ("Zlib", "the zlib License"),
    ("Apache-2.0", "the Apache License, Version 2.0"), ("Apache-2.0", "the Apache License 2.0"),
    ("Apache-2.0", "the Apache 2.0 License"), ("Apache-2.0", "Apache-2.0"),
    ("BSD", "the BSD License"), ("BSD", "a BSD-style license"), ("0BSD", "the BSD Zero Clause License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"), ("BSD-2-Clause", "the 2-Clause BSD License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"), ("BSD-3-Clause", "the 3-Clause BSD License"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"), ("MPL-2.0", "the Mozilla Public License 2.0"),
    ("MPL-2.0", "MPL 2.0"), ("MPL-1.1", "the Mozilla Public License, version 1.1"),
    ("EPL-2.0", "the Eclipse Public License 2.0"), ("EPL-2.0", "the Eclipse Public License v2.0"),
    ("EPL-1.0", "the Eclipse Public License 1.0"), ("EPL-1.0", "the Eclipse Public License v1.0"),
    ("EUPL-1.2", "the EUPL, Version 1.2"), ("BSL-1.0", "the Boost Software License, Version 1.0"),
    ("Artistic-2.0", "the Artistic License 2.0"), ("OFL-1.1", "the SIL Open Font License, Version 1.1"),
    ("CC0-1.0", "CC0 1.0"), ("ODbL-1.0", "the Open Database License"), ("PostgreSQL", "the PostgreSQL License"),
    ("GPL", "the GNU General Public License"), ("GPL", "the GNU GPL"), ("LGPL", "the GNU LGPL"),
    ("LGPL", "the GNU Lesser General Public License"), ("AGPL", "the GNU Affero General Public License"),
    ("AGPL", "the GNU AGPL"),
)

#: GNU licences: identifier, short name, name, version, and what their headers call the work.
_GNU = (
    ("GPL-2.0", "GPL", "General", "2", "program"), ("GPL-3.0", "GPL", "General", "3", "program"),
    ("LGPL-2.0", "LGPL", "Library General", "2", "library"), ("LGPL-2.1", "LGPL", "Lesser General", "2.1", "library"),
    ("LGPL-3.0", "LGPL", "Lesser General", "3", "library"), ("LGPL-3.0", "LGPL", "Lesser General", "3", "program"),
    ("AGPL-3.0", "AGPL", "Affero General", "3", "program"),
)
_GNU_NAMES = ("the GNU {name} Public License, version {version}", "the GNU {name} Public License v{version}",
              "the {short} version {version}", "the {short} v{version}", "the GNU {short} version {version}",
              "the GNU {short} v{version}", "the GNU {short}v{version}", "{license_id}", "the {license_id}")
_GNU_HEADERS = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public "
    "License as published by the Free Software Foundation, either version {version} of the License, or (at your "
    "option) any later version.",
    "This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} Public "
    "License version {version} as published by the Free Software Foundation.",
    "This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} Public "
    "License as published by the Free Software Foundation, version {version} of the License.",
)

_CREATIVE_COMMONS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-ND", "Attribution-NoDerivs"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs"),
    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CREATIVE_COMMONS_FORMS = (
    *[f"{lead} CC {{short}} {{version}}." for lead in _LEADS],
    "Creative Commons {name} {version}", "https://creativecommons.org/licenses/{short}/{version}/",
)

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:")
_BSD_CLAUSES = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.",
)
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal {preposition} the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so")

_TEXTS = (
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", _MIT.format(preposition="in") + ", subject to the following conditions:"),
    ("MIT-0", _MIT.format(preposition="in") + "."),
    ("NCSA", _MIT.format(preposition="with") + ", subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at"),
    ("BSD", _BSD),
    ("BSD-2-Clause", " ".join([_BSD, *_BSD_CLAUSES[:2]])),
    ("BSD-2-Clause", " ".join([_BSD, *[f"{i}. {x}" for i, x in enumerate(_BSD_CLAUSES[:2], 1)]])),
    ("BSD-3-Clause", " ".join([_BSD, *_BSD_CLAUSES])),
    ("BSD-3-Clause", " ".join([_BSD, *[f"{i}. {x}" for i, x in enumerate(_BSD_CLAUSES, 1)]])),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you "
                "may not use this file except in compliance with the License."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License v1.0 which accompanies this distribution"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("CDDL-1.0", "The contents of this file are subject to the terms of the Common Development and Distribution License "
                 "(the \"License\"). You may not use this file except in compliance with the License."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                "software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, "
                "display, distribute, execute, and transmit the Software"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "https://creativecommons.org/publicdomain/zero/1.0/"),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("PostgreSQL", "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, "
                   "without fee, and without a written agreement is hereby granted"),
    *[(f"GFDL-{version}", "Permission is granted to copy, distribute and/or modify this document under the terms of the "
       f"GNU Free Documentation License, Version {version} or any later version published by the Free Software "
       "Foundation") for version in ("1.1", "1.2", "1.3")],
)

#: Licences named by their identifier in the first lines of source files.
_IDENTIFIERS = (
    "0BSD", "AGPL-3.0", "Apache-2.0", "Artistic-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-SA-4.0",
    "CC0-1.0", "CDDL-1.0", "EPL-1.0", "EPL-2.0", "EUPL-1.2", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT",
    "MPL-1.1", "MPL-2.0", "NCSA", "OFL-1.1", "PostgreSQL", "Unlicense", "Zlib",
)

NOTICES: tuple[tuple[str, str], ...] = tuple(dict.fromkeys([
    *_TEXTS,
    *[(license_id, f"SPDX-License-Identifier: {license_id}") for license_id in _IDENTIFIERS],
    *[(license_id, f"{lead} {name}.") for license_id, name in _NAMES for lead in _LEADS],
    *[(license_id, f"{lead} {form.format(license_id=license_id, short=short, name=name, version=version)}.")
      for license_id, short, name, version, _ in _GNU for form in _GNU_NAMES for lead in _LEADS],
    *[(license_id, form.format(work=work, name=name, version=version))
      for license_id, _, name, version, kind in _GNU for form in _GNU_HEADERS for work in (kind, "file")],
    *[(f"CC-{short}-{version}", form.format(short=short, name=name, version=version))
      for short, name in _CREATIVE_COMMONS for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
      for form in _CREATIVE_COMMONS_FORMS],
]))
