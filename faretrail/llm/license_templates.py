"""Public licence names and standard notice text, grouped by licence family."""

LICENSE_NAMES = {
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"],
    "Apache": [
        "Apache License",
        "Apache License, Version 2.0",
        "Apache-2.0",
        "Apache Software License",
    ],
    "BSD": ["BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license"],
    "CC-BY": ["CC BY 4.0", "CC BY 3.0", "CC BY 2.0", "Creative Commons Attribution"],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
    ],
    "CC-BY-ND": [
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "CC-BY-SA": [
        "CC BY-SA",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike",
    ],
    "EPL": ["Eclipse Public License", "EPL-1.0", "EPL-2.0"],
    "GFDL": ["GNU Free Documentation License", "GFDL-1.3"],
    "GPL": [
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ],
    "ISC": ["ISC License"],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL-2.1",
        "LGPL-3.0",
    ],
    "MIT": ["MIT License", "MIT licence", "Expat License"],
    "MPL": ["Mozilla Public License", "MPL-1.1", "MPL-2.0"],
    "public-domain": ["CC0 1.0", "Creative Commons Zero", "the Unlicense"],
}

NOTICES = {
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "proprietary": [
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "dedicated to the public domain",
    ],
}

# Families whose bare name identifies a licence, but only in a short-form or multi-licence statement.
LICENSE_IDENTIFIERS = ["AGPL", "Apache", "BSD", "GPL", "ISC", "LGPL", "MIT"]
SHORT_FORM_TEMPLATES = [
    "License: {}",
    "Licence: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "{}-licensed",
]

# Common phrasings of a licence grant.
GRANT_TEMPLATES = [
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}, version 3.",
    "Text is available under the {}; additional terms may apply.",
    "Copyright (c) the authors. All rights reserved. Use of this source code is governed by a {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published "
    "by the Free Software Foundation, either version 2 of the License, or (at your option) any later version.",
]

# Templates for dual licensing and for negated grants.
MULTI_LICENSE_TEMPLATES = [
    "SPDX-License-Identifier: {} OR {}",
    "SPDX-License-Identifier: {} AND {}",
    "Licensed under {} or {}.",
    "Licensed under {} and {}.",
]
NEGATED_GRANT_TEMPLATES = [
    "This work is not licensed under the {}.",
    "It was never released under {}.",
    "No longer covered by the {}.",
]

# Words that open a negation scope, and words that close it before the end of the clause.
NEGATIONS = [
    "not",
    "never",
    "neither",
    "nor",
    "no longer",
    "isn't",
    "aren't",
    "wasn't",
    "cannot",
]
NEGATION_TERMINATORS = ["but", "except", "unless", "only", "and"]

# Common English words that appear in almost any long paragraph.
STOP_WORDS = "a an and are as at be by for from in is it not of on or that the they this to was were with you"

# Hard negatives for the `unknown` class: fictitious licences and unrelated sentences with similar vocabulary.
DISTRACTOR_NAMES = [
    "Harbour Community License",
    "Open Terms Public License",
    "General Terms of Use",
    "Studio License 2.0",
]
DISTRACTOR_SENTENCES = [
    "A driving license is required to rent a car.",
    "The Apache helicopter landed next to the general.",
    "After studying at MIT they joined a public library.",
    "The commons were open to the general public, and all seats were reserved.",
    "Human rights are granted to any person, free of charge and without restriction.",
    "Version 2.0 of the software was released under great pressure.",
    "The gnu is a large antelope of the open plains.",
]
