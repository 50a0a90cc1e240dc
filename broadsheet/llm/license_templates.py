"""Default templates for licence notice detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence notice, anchored on its first key phrase with the others nearby, and scored against ``wording``."""

    label: str
    key_phrases: tuple[str, ...]
    wording: str


_GNU_NOTICE = "you can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation"

# Standard wording of public licence notices.
TEMPLATES = (
    LicenseTemplate(
        "mit", ("under the MIT License",), "Released under the MIT License."
    ),
    LicenseTemplate(
        "mit", ("SPDX-License-Identifier: MIT",), "SPDX-License-Identifier: MIT"
    ),
    LicenseTemplate(
        "mit",
        (
            "Permission is hereby granted, free of charge",
            "to any person obtaining a copy",
        ),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    LicenseTemplate(
        "apache-2",
        ("Apache License, Version 2",),
        "Licensed under the Apache License, Version 2.0.",
    ),
    LicenseTemplate(
        "apache-2",
        ("SPDX-License-Identifier: Apache-2.0",),
        "SPDX-License-Identifier: Apache-2.0",
    ),
    LicenseTemplate(
        "gpl-2",
        ("GNU General Public License", "either version 2"),
        _GNU_NOTICE.format("GNU General Public License"),
    ),
    LicenseTemplate(
        "gpl-3",
        ("GNU General Public License", "either version 3"),
        _GNU_NOTICE.format("GNU General Public License"),
    ),
    LicenseTemplate(
        "gpl-2",
        ("GNU General Public License, version 2",),
        "licensed under the GNU General Public License",
    ),
    LicenseTemplate(
        "gpl-3",
        ("GNU General Public License, version 3",),
        "licensed under the GNU General Public License",
    ),
    LicenseTemplate(
        "lgpl",
        ("GNU Lesser General Public License",),
        _GNU_NOTICE.format("GNU Lesser General Public License"),
    ),
    LicenseTemplate(
        "agpl",
        ("GNU Affero General Public License",),
        _GNU_NOTICE.format("GNU Affero General Public License"),
    ),
    LicenseTemplate(
        "mpl-2",
        ("Mozilla Public License", "2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "bsd",
        ("Redistribution and use in source and binary forms", "are permitted"),
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    LicenseTemplate(
        "isc",
        ("for any purpose with or without fee", "is hereby granted"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    LicenseTemplate(
        "unlicense",
        ("free and unencumbered software", "public domain"),
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("cc0", ("CC0 1.0",), "CC0 1.0 Universal"),
    LicenseTemplate("cc-by", ("CC BY 4.0",), "Licensed under CC BY 4.0."),
    LicenseTemplate(
        "cc-by",
        ("Creative Commons Attribution 4.0",),
        "Creative Commons Attribution 4.0 International License",
    ),
    LicenseTemplate("cc-by-sa", ("CC BY-SA",), "Licensed under CC BY-SA 4.0."),
    LicenseTemplate(
        "cc-by-sa",
        ("Creative Commons Attribution-ShareAlike",),
        "Attribution-ShareAlike 4.0 License",
    ),
    LicenseTemplate("cc-by-nd", ("CC BY-ND",), "Licensed under CC BY-ND 4.0."),
    LicenseTemplate("cc-by-nc", ("CC BY-NC",), "Licensed under CC BY-NC 4.0."),
    LicenseTemplate(
        "cc-by-nc",
        ("Creative Commons Attribution-NonCommercial",),
        "Attribution-NonCommercial 4.0 License",
    ),
    LicenseTemplate(
        "all-rights-reserved", ("All rights reserved",), "All rights reserved."
    ),
)
