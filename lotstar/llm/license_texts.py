"""Licence names, notice templates and reference passages for training the licence family classifier."""

# Common names and SPDX identifiers for each licence family.
LICENSE_NAMES = {
    "agpl": (
        "GNU Affero General Public License",
        "GNU Affero General Public License, version 3",
        "AGPL-3.0",
        "AGPLv3",
    ),
    "apache": (
        "Apache License",
        "Apache License, Version 2.0",
        "Apache 2.0 License",
        "Apache-2.0",
    ),
    "bsd": (
        "BSD License",
        "BSD 3-Clause License",
        "Simplified BSD License",
        "BSD-2-Clause",
        "BSD-3-Clause",
    ),
    "cc-by": (
        "Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution License",
        "CC BY 4.0",
        "CC BY 3.0",
    ),
    "cc-by-nc": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives License",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND 4.0",
    ),
    "cc-by-nd": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
    ),
    "cc-by-sa": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
    ),
    "gpl": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "isc": ("ISC License", "ISC"),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Lesser General Public License, version 3",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "mit": ("MIT License", "Expat License", "MIT"),
    "mpl": ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"),
    "public-domain": (
        "Creative Commons Zero License",
        "CC0 1.0 Universal",
        "CC0-1.0",
        "Unlicense",
    ),
}

# Templates for notices that grant a licence. The placeholder takes the licence name.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "This work is licensed under a {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "Content is available under {}.",
    "Published under the {}.",
    "Under the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Distinctive sentences from the licence texts and their standard notices.
PASSAGES = {
    "agpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met.",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted.",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ),
}

# Negative examples: sentences that mention a licence without granting it, and licences outside the supported families.
MENTION_TEMPLATES = (
    "We compared the {} with other terms.",
    "What does {} mean?",
    "A short history of the {} follows.",
)
OTHER_LICENSE_NAMES = (
    "Artistic License 2.0",
    "Eclipse Public License, version 2",
    "Open Font License",
    "zlib License",
    "EUPL-1.2",
)
# Unrelated sentences that share vocabulary with licence notices.
HARD_NEGATIVES = (
    "The general public may not use this form without permission.",
    "All seats are reserved, and the rights of passengers are limited.",
    "She was released under supervision and her driving license was restored.",
    "This work is published free of charge by the foundation.",
    "A new version of the software is available for any purpose.",
    "The creative program of the library is open to the public.",
)

# Words that carry no signal as unigrams and are only used within longer n-grams.
STOP_WORDS = (
    "a all and any are as be been by can for has in into is it may no not of or that the this to under v via with "
    "without you"
).split()
