"""Reference phrases used to train the licence classifier and confirm its predictions."""

# Licence names and aliases, keyed by licence family.
LICENSE_NAMES = {
    "MIT": (
        "MIT License",
        "MIT Licence",
        "License: MIT",
        "SPDX-License-Identifier: MIT",
    ),
    "Apache": ("Apache License, Version 2.0", "Apache-2.0", "Apache Software License"),
    "BSD": ("BSD License", "BSD-3-Clause", "BSD-2-Clause", "BSD-style license"),
    "ISC": ("ISC License", "SPDX-License-Identifier: ISC"),
    "MPL": ("Mozilla Public License", "MPL-2.0"),
    "EPL": ("Eclipse Public License", "EPL-2.0"),
    "GPL": (
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "LGPL": ("GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0"),
    "CC-BY": ("CC BY 4.0", "CC BY 3.0", "Creative Commons Attribution 4.0"),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC 3.0",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
    ),
    "public-domain": ("CC0", "Creative Commons Zero", "Unlicense"),
}

# Clauses from licence texts and standard headers that do not name a licence, keyed by family.
LICENSE_CLAUSES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    "Apache": (
        "Unless required by applicable law or agreed to in writing, software distributed under "
        'the License is distributed on an "AS IS" BASIS',
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "MPL": (
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced without prior written permission",
    ),
}

# Licences outside the families above, used as training examples for the unknown-licence class.
OTHER_LICENSE_NAMES = (
    "Artistic License",
    "Boost Software License, Version 1.0",
    "SIL Open Font License",
    "Open Government Licence",
    "European Union Public Licence",
    "Microsoft Public License",
    "Open Database License",
    "a commercial license",
    "a separate license agreement",
)

# Templates for typical notices containing a licence name or clause.
NAME_FORMATS = (
    "{}",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}, version 2 or later; see the file LICENSE.",
    "Text is available under the {}; additional terms may apply.",
    "You may not use this file except in compliance with the {}.",
    "Copyright 2020 The Authors. All rights reserved. Use of this code is governed by the {}.",
    "This program is free software: you can redistribute it and/or modify it under the {}.",
)
CLAUSE_FORMATS = (
    "{}",
    "{}.",
    "Copyright 2020 The Authors. {}.",
    "Copyright (c) 2019. {}.",
    "{}. See the terms of use.",
    "Notice: {}.",
)

# Ordinary prose that shares vocabulary with licence notices, used to train the no-notice class.
HARD_NEGATIVES = (
    "She studied at MIT before she moved to the coast.",
    "The Apache server logs show an error after the update to version 2.4.",
    "He lost his driving license and had to take the bus to work.",
    "The museum is open to the general public, free of charge.",
    "All seats are reserved, and the rights of passengers are listed below.",
    "Please cc the whole team and send a copy of the file by Monday.",
    "The film was released last year under a different title.",
    "A creative mind needs no permission to use a new source of ideas.",
    "The GNU compiler runs on BSD, and Mozilla has released software for both.",
    "The pub is licensed to sell wine, and its terms are available at the bar.",
    "The House of Commons debated copyright law and the domain of public health.",
)

# N-grams containing only these words and numbers carry no signal for licence classification.
STOP_WORDS = frozenset(
    "a an and any are as at be by can for if in into is it may no not of on one or that the this "
    "to was with you".split()
)
