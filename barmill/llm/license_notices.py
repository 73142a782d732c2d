"""Labelled seed paragraphs for the licence classifier."""

# Standard notices and well-known sentences from public licences, keyed by licence family.
TEMPLATES = {
    "agpl": [
        "Licensed under the GNU Affero General Public License",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public"
        " License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL-3.0",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "Released under the Apache License",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License",
        "Released under the BSD License",
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "Licensed under CC BY-NC-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International"
        " License",
    ],
    "cc-by-nd": [
        "Licensed under CC BY-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International"
        " License",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International"
        " License",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "Released under the GNU GPL",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-3.0",
    ],
    "lgpl": [
        "Licensed under the GNU Lesser General Public License",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public"
        " License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL-2.1",
    ],
    "mit": [
        "Licensed under the MIT License",
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": [
        "Licensed under the Mozilla Public License, version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "proprietary": [
        "All rights reserved",
        "Copyright 2020. All rights reserved",
        "No part of this publication may be reproduced without prior written permission",
        "Unauthorized copying of this file is strictly prohibited",
    ],
    "public-domain": [
        "This work is dedicated to the public domain",
        "This is free and unencumbered software released into the public domain",
        "Licensed under CC0 1.0 Universal",
        "SPDX-License-Identifier: CC0-1.0",
    ],
}

# Synthetic sentences that share vocabulary with the licences above but grant none of them.
HARD_NEGATIVES = [
    "The pharmacy is licensed under state law",
    "Every taxi must be licensed under the new rules",
    "The suspect was released under investigation",
    "The album was released under another name",
    "The report was released under a freedom of information request",
    "Licensed under the Example Community License, version 1",
    "Released under a custom license",
    "This work is licensed under separate terms",
    "You may obtain a copy of your driving license at the town hall",
    "The museum is open to the general public free of charge",
    "All rights come with duties, and all seats are reserved",
    "Permission is granted to any person who applies in writing",
    "They studied at MIT and later worked for Mozilla",
    "The Apache server reads its source code from this folder",
    "The gnu is an antelope of the open plains",
    "The Free Software Foundation and Creative Commons held a meeting",
    "The facts have been in the public domain for years",
    "This work is dedicated to my parents",
    "The offer is subject to the terms of the contract",
    "Send the letter by post and cc the international office",
    "No part of the building may be entered without a helmet",
    "The text is available under the link below, in a new version",
    "SPDX-License-Identifier: NOASSERTION",
]

# Words that do not help identify a licence and often vary between its notices.
STOP_WORDS = (
    "a an and are as at be for from in is it of on or that the this to was with".split()
)
