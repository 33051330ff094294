"""Reference text used to train the licence classifier and confirm its predictions."""

from __future__ import annotations

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """The names of a licence family and passages from its standard texts."""

    names: tuple[str, ...] = ()
    passages: tuple[str, ...] = ()


def _creative_commons_family(code: str, terms: str) -> LicenseFamily:
    return LicenseFamily(
        (f"CC {code}", f"Creative Commons {terms}", f"Creative Commons {code}")
    )


PROPRIETARY = "Proprietary"

# Public licences by family. Versions of one licence belong to the same family.
FAMILIES = {
    "MIT": LicenseFamily(
        ("MIT", "MIT License", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without "
            "restriction",
            "The above copyright notice and this permission notice shall be included in all "
            "copies or substantial portions of the Software",
        ),
    ),
    "Apache": LicenseFamily(
        ("Apache-2.0", "Apache License", "Apache Licence", "Apache Software License"),
        (
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
            "Unless required by applicable law or agreed to in writing, software distributed "
            "under the License is distributed on an AS IS BASIS",
        ),
    ),
    "BSD": LicenseFamily(
        (
            "BSD",
            "BSD License",
            "BSD-3-Clause",
            "BSD 2-Clause License",
            "New BSD License",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC", "ISC License"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose "
            "with or without fee is hereby granted",
        ),
    ),
    "MPL": LicenseFamily(
        ("MPL", "MPL-2.0", "Mozilla Public License"),
        (
            "If a copy of the MPL was not distributed with this file, You can obtain one",
        ),
    ),
    "GPL": LicenseFamily(
        ("GPL", "GPLv2", "GPLv3", "GNU GPL", "GNU General Public License")
    ),
    "LGPL": LicenseFamily(
        ("LGPL", "LGPLv3", "GNU LGPL", "GNU Lesser General Public License")
    ),
    "AGPL": LicenseFamily(
        ("AGPL", "AGPLv3", "GNU AGPL", "GNU Affero General Public License")
    ),
    "GFDL": LicenseFamily(("GFDL", "GNU FDL", "GNU Free Documentation License")),
    "CC-BY": _creative_commons_family("BY", "Attribution"),
    "CC-BY-SA": _creative_commons_family("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND": _creative_commons_family("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC": LicenseFamily(
        _creative_commons_family("BY-NC", "Attribution-NonCommercial").names
        + _creative_commons_family(
            "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
        ).names
        + _creative_commons_family(
            "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
        ).names
    ),
    "Public-Domain": LicenseFamily(
        ("CC0", "Creative Commons Zero", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain",
            "This work has been dedicated to the public domain",
            "This work is in the public domain",
        ),
    ),
    PROPRIETARY: LicenseFamily(
        passages=(
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
            "No part of this publication may be reproduced without prior written permission",
            "Unauthorized copying of this file, via any medium, is strictly prohibited",
        )
    ),
}

# Templates for granting a licence by name, and version suffixes that may follow the name.
GRANT_TEMPLATES = (
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "Published under a {} licence",
    "Distributed under the terms of the {}",
    "This work is licensed under a {}",
    "This project is licensed under the {}",
    "Text is available under the {}; additional terms may apply",
    "Use of this source code is governed by the {}",
    "This file is subject to the terms of the {}",
    "This is free software: you can redistribute it and/or modify it under the terms of the {}",
    "You should have received a copy of the {} along with this program",
    "Licensed under the {}; you may not use this file except in compliance with the License",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Dieses Werk ist lizenziert unter der {}",
    "Ce document est publié sous licence {}",
    "Esta obra está bajo una licencia {}",
)
VERSION_SUFFIXES = (
    "",
    "",
    " 2.0",
    " 3.0",
    " 4.0",
    " 4.0 International",
    ", Version 2.0",
    ", version 3",
)

# Licences outside the known families, used as training examples for the unknown class.
OTHER_LICENSE_NAMES = (
    "Artistic License",
    "Boost Software License",
    "Common Development and Distribution License",
    "Eclipse Public License",
    "European Union Public Licence",
    "Open Data Commons Open Database License",
    "Open Government Licence",
    "Server Side Public License",
    "SIL Open Font License",
    "zlib",
)

# Sentences that use licence vocabulary but are not licence notices.
HARD_NEGATIVES = (
    "She studied physics at MIT before she moved to the coast",
    "Wir fahren mit dem Zug unter der Brücke hindurch",
    "The Apache web server was restarted during the night",
    "He lost his fishing license and was told to apply for a new one",
    "The bar is licensed to sell wine under the new law",
    "The general public was not allowed into the building",
    "Please cc the team by noon with a copy of this file",
    "All seats are reserved and all guests have the same rights",
    "The album was released under another title in the following year",
    "This work is the subject of a long and creative debate in the commons",
    "The new version of the software is distributed with its source code and documentation",
    "You may obtain permission to use the hall free of charge for any purpose",
    "Prices are subject to change, and the terms of the loan are available on request",
    "Ce document est publié par la ville, et tous les habitants ont des droits",
    "Esta obra está en el museo y todos los visitantes tienen derechos",
)
