"""Default notice templates and phrases for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice and the ``label`` assigned on a match. Notices in a ``family`` differ by only a few words."""

    label: str
    family: str
    text: str


# Maps each phrase to the label assigned when its words appear consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# GNU licenses as (label, name, version).
GNU_LICENSES = (
    ("gpl-2", "General Public License", "2"),
    ("gpl-3", "General Public License", "3"),
    ("lgpl-2.1", "Lesser General Public License", "2.1"),
    ("lgpl-3", "Lesser General Public License", "3"),
    ("agpl-3", "Affero General Public License", "3"),
)
GNU_NOTICES = (
    "Licensed under the GNU {name}, version {version}",
    "under the terms of the GNU {name} as published by the Free Software Foundation, either version {version}",
)

# Creative Commons licenses as (code, name).
CC_LICENSES = (
    ("by", "Attribution"),
    ("by-sa", "Attribution-ShareAlike"),
    ("by-nd", "Attribution-NoDerivatives"),
    ("by-nc", "Attribution-NonCommercial"),
    ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)
CC_NOTICES = (
    "Licensed under CC {code} 4.0",
    "licensed under a Creative Commons {name} 4.0 International License",
)

# Standard notices and opening sentences of common public licenses.
TEMPLATES = (
    LicenseTemplate("mit", "mit", "Released under the MIT License"),
    LicenseTemplate(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    LicenseTemplate(
        "apache-2", "apache-mozilla", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate("bsd", "bsd", "Released under the BSD License"),
    LicenseTemplate(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate(
        "mpl-2",
        "apache-mozilla",
        "Licensed under the Mozilla Public License, Version 2.0",
    ),
    LicenseTemplate(
        "mpl-2",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("cc0", "cc0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate("all-rights-reserved", "reserved", "All rights reserved"),
    *(
        LicenseTemplate(label, "gnu", notice.format(name=name, version=version))
        for label, name, version in GNU_LICENSES
        for notice in GNU_NOTICES
    ),
    *(
        LicenseTemplate(f"cc-{code}", "commons", notice.format(code=code, name=name))
        for code, name in CC_LICENSES
        for notice in CC_NOTICES
    ),
)
