"""Training data for the license classifier: names and standard wording of public licenses."""

# Common names and SPDX identifiers for each license family.
LICENSE_NAMES = {
    "Apache": ("Apache License, Version 2.0", "Apache License", "Apache-2.0"),
    "MIT": ("MIT License", "MIT Licence", "Identifier: MIT"),
    "BSD": ("BSD License", "BSD-3-Clause", "BSD-2-Clause", "BSD-style license"),
    "ISC": ("ISC License", "Identifier: ISC"),
    "GPL": (
        "GNU General Public License",
        "GNU GPL",
        "GPL-3.0",
        "GPL-2.0",
        "GPLv3",
        "GPLv2",
    ),
    "LGPL": ("GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0"),
    "MPL": ("Mozilla Public License", "MPL-2.0"),
    "CC-BY": ("Creative Commons Attribution License", "CC BY 4.0", "CC BY 3.0"),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike", "CC BY-SA 4.0", "CC BY-SA"),
    "CC-BY-NC": (
        "Creative Commons Attribution-NonCommercial",
        "CC BY-NC 4.0",
        "CC BY-NC-SA",
    ),
    "CC-BY-ND": (
        "Creative Commons Attribution-NoDerivatives",
        "CC BY-ND 4.0",
        "CC BY-ND",
    ),
    "Public-Domain": ("CC0 1.0 Universal", "Public Domain Dedication", "Unlicense"),
}

# (prefix, suffix) pairs that surround a license name in a notice.
NOTICE_TEMPLATES = (
    ("Licensed under the", ""),
    ("Released under the", ""),
    ("This work is licensed under a", "International License"),
    ("This project is licensed under the", "see the LICENSE file for details"),
    ("Distributed under the terms of the", "version 3 or later"),
    ("Content is available under", "unless otherwise noted"),
    ("Copyright 2020 The Authors. All rights reserved. Use is governed by the", ""),
    ("SPDX-License-Identifier:", ""),
    ("License:", ""),
)

# Characteristic passages from the license texts and their standard headers.
LICENSE_PASSAGES = {
    "Apache": (
        "you may not use this file except in compliance with the License. You may obtain a copy "
        "of the License at",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    "Public-Domain": (
        "This is free and unencumbered software released into the public domain",
        "has waived all copyright and related or neighboring rights to this work",
    ),
    "Proprietary": (
        "All rights reserved",
        "Copyright 2020 The Company. All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without prior written permission",
    ),
}

# Negative examples: licenses outside the known families, and non-notices with similar vocabulary.
OTHER_LICENSE_NAMES = (
    "Artistic License 2.0",
    "Eclipse Public License",
    "Open Font License",
    "same terms",
)
HARD_NEGATIVES = (
    "She studied physics at MIT and later taught there",
    "The Apache web server logs every request to a file",
    "You need a valid license to drive a truck on public roads",
    "The museum is open to the general public free of charge",
    "All seats are reserved for members of the foundation",
    "Human rights apply to all people without restriction",
    "Version 2.0 of the program was released under pressure",
    "The House of Commons debated support for creative work",
    "A gnu is a large antelope, and the lesser kudu a small one",
    "Send a copy of the documentation by mail and cc the authors",
    "The company bought a domain for its international project",
    "Ask for permission before you modify the source code of the library",
    "The score was 3 0 at the break and 4 1 at the end",
)
