"""Wordings by which texts name their licence, to train and confirm licence detection."""

from __future__ import annotations

#: Names of each licence family, as sentences use them.
NAMES = {
    "AGPL": ("GNU Affero General Public License", "GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPLv3", "AGPL-3.0", "AGPL license"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license", "Apache Software License", "Apache-2.0", "Apache License"),
    "BSD": ("BSD License", "3-clause BSD License", "2-clause BSD license", "BSD 3-Clause License", "BSD-style license", "New BSD License", "BSD-3-Clause", "BSD-2-Clause"),
    "BSL": ("Boost Software License, Version 1.0", "Boost Software License", "BSL-1.0"),
    "CC-BY": ("Creative Commons Attribution 4.0 International License", "Creative Commons Attribution License", "CC BY 4.0", "CC-BY-4.0", "CC BY license"),
    "CC-BY-NC": ("Creative Commons Attribution-NonCommercial 4.0 International License", "Creative Commons Attribution-NonCommercial License", "CC BY-NC 4.0", "CC-BY-NC-4.0", "CC BY-NC license"),
    "CC-BY-NC-ND": ("Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License", "Creative Commons Attribution-NonCommercial-NoDerivs License", "CC BY-NC-ND 4.0", "CC-BY-NC-ND-4.0"),
    "CC-BY-NC-SA": ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "Creative Commons Attribution-NonCommercial-ShareAlike License", "CC BY-NC-SA 4.0", "CC-BY-NC-SA-4.0"),
    "CC-BY-ND": ("Creative Commons Attribution-NoDerivatives 4.0 International License", "Creative Commons Attribution-NoDerivs License", "CC BY-ND 4.0", "CC-BY-ND-4.0"),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike 4.0 International License", "Creative Commons Attribution-ShareAlike License", "CC BY-SA 4.0", "CC-BY-SA-4.0", "CC BY-SA license"),
    "CC0": ("Creative Commons Zero license", "CC0 1.0 Universal license", "CC0 1.0 Universal Public Domain Dedication", "CC0 license", "CC0-1.0"),
    "EPL": ("Eclipse Public License 2.0", "Eclipse Public License v1.0", "Eclipse Public License", "EPL-2.0", "EPL license"),
    "GPL": ("GNU General Public License", "GNU General Public License, version 3", "GNU General Public License v2.0", "GNU GPL", "GPLv3", "GPLv2", "GPL license", "GPL-3.0-or-later", "GPL-2.0-only"),
    "ISC": ("ISC License", "ISC"),
    "LGPL": ("GNU Lesser General Public License", "GNU Lesser General Public License, version 2.1", "GNU Library General Public License", "GNU LGPL v3", "LGPLv3", "LGPL license", "LGPL-2.1-or-later"),
    "MIT": ("MIT License", "MIT license", "MIT License (MIT)", "MIT/X11 license", "Expat license", "MIT"),
    "MPL": ("Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "Mozilla Public License", "MPL 2.0", "MPL-2.0"),
    "MulanPSL": ("Mulan PSL v2", "Mulan Permissive Software License, Version 2", "Mulan PSL license", "MulanPSL-2.0"),
    "Unlicense": ("Unlicense", "Unlicense license"),
    "Zlib": ("zlib License", "zlib/libpng license", "Zlib"),
}
#: Paragraphs of licence texts, and headers that the licences ask source files to carry.
PARAGRAPHS = {
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
        "The ASF licenses this file to you under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ),
    "BSL": ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software.",),
    "CC0": ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",),
    "EPL": ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    "MulanPSL": (
        "This software is licensed under Mulan PSL v2.",
        "You can use this software according to the terms and conditions of the Mulan PSL v2.",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "Zlib": ("This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.",),
}
#: Sentences that grant a licence; ``{}`` stands for its name.
GRANTS = (
    "{}", "The {}", "Licensed under the {}.", "Licensed under {}.", "Released under the {}.", "Available under the {}.", "Distributed under the terms of the {}.",
    "This project is licensed under the terms of the {}.", "This work is licensed under a {}.", "The code is covered by the {}, see the file LICENSE for details.",
    "SPDX-License-Identifier: {}", "License: {}", "This file is part of a library that is published under the {}.", "You may use this software under the {}.",
)
#: More such sentences, kept out of training to set the threshold with.
OTHER_GRANTS = (
    "All source files are made available to you under the {}.", "Text and pictures may be shared under the {}.", "Use of this package is subject to the {}.",
    "It is free software, licensed under {}.",
)
#: Names of licences that belong to no family above; made up for training.
UNFAMILIAR_NAMES = (
    "Harbor Data License", "Company Proprietary License", "Open Orchard License 1.1", "Vendor Source Code License Agreement", "Riverside Community License, Version 3",
    "LicenseRef-Internal", "Evaluation License", "Sample Font License 2.0", "Research Only Model License", "Acme End User License", "Lantern Public License",
    "Northern General License v2", "Commercial License", "Free Tools License", "Attribution Assurance License", "Software License Version 1.0",
)
OTHER_UNFAMILIAR_NAMES = ("Meadow Shared Source License", "Quarry Public License 4.0", "Limited Trial License", "Tern Model License")
#: Sentences that use the same words without naming the licence of a work.
ORDINARY = (
    "She renewed her driving license last week.", "The agency may suspend the license of a broker.", "A license fee is due every year.", "He lost his license after the accident.",
    "The restaurant applied for a liquor license.", "Only licensed physicians may prescribe it.", "The bank received a license to operate from the regulator.",
    "The license plate was found near the road.", "The driver showed an expired license to the police.", "The city will license street vendors from May.",
    "The public version of the report is free.", "Students of the general school project met at MIT.", "The terms of the contract are under review.", "Researchers at MIT licensed the patent to a company.",
    "Apache helicopters flew over the creative quarter.", "All source material is subject to review.", "The work is available in common libraries.", "My driving license was released by the office.",
    "The redistribution of land was debated in parliament.", "The house is sold as is, without warranty.", "The court granted permission to use the building.", "Redistribution of income is the subject of this book.",
    "Poetic license is part of the work.", "The gnu is a large antelope of the savanna.", "Er kam mit einem Freund und ohne license.", "La licence de football coute cher.", "Elle prepare une licence de droit.", "El licenciado trabaja con la empresa.",
    "Which license should a new project choose?", "Software licenses differ in what they ask of users.", "The company changed the license of its database last year.", "A license is a permission to do something.",
    "You may convey verbatim copies of the source code as you receive it, in any medium.", "Each contributor grants you a non-exclusive, worldwide, royalty-free patent license.",
    "If you do not accept this License you may not propagate or modify any covered work.", "See the License for the specific language governing permissions and limitations under the License.",
    "Everyone is permitted to copy and distribute verbatim copies of this license document.", "You may obtain a copy of the License at the address below.",
    "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
)
