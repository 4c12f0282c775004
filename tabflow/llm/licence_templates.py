"""Text templates for licence detection: short references and standard licence notices.

Braces mark a template's key phrases, which must match word for word. Matching ignores case and
punctuation.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A text pattern that identifies the licence ``label``."""

    label: str
    text: str


# Short references that are also reported separately, as a baseline for the other templates.
BASE_TEMPLATES = (
    Template("mit", "{under the MIT license}"),
    Template("apache-2", "{Apache License, Version 2}"),
    Template("cc-by-nc", "{CC BY-NC}"),
)

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {%s} as"
    " published by the Free Software Foundation, either {version %s of the License}, or (at your"
    " option) any later version."
)
_GNU_LICENCES = (
    ("gpl-2", "GNU General Public License", "2"),
    ("gpl-3", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3", "GNU Lesser General Public License", "3"),
    ("agpl-3", "GNU Affero General Public License", "3"),
)
_SPDX_IDENTIFIERS = {
    "mit": "MIT",
    "apache-2": "Apache-2.0",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "agpl-3": "AGPL-3.0",
    "mpl-2": "MPL-2.0",
    "bsd": "BSD",
    "isc": "ISC",
    "unlicense": "Unlicense",
}

TEMPLATES = (
    *BASE_TEMPLATES,
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to {deal in the Software'
        " without restriction}, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "apache-2",
        "you may not use this file except in compliance with the License. You may obtain a copy of"
        " the License at http://www.{apache.org/licenses/LICENSE-2.0}",
    ),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with"
        " or without fee is hereby granted}, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}.",
    ),
    Template(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}.",
    ),
    Template("cc0", "{CC0 1.0}"),
    Template("cc-by", "{CC BY 4.0}"),
    Template("cc-by", "{Creative Commons Attribution 4.0}"),
    Template("cc-by-sa", "{CC BY-SA}"),
    Template("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    Template("cc-by-nd", "{CC BY-ND}"),
    Template("cc-by-nd", "{Creative Commons Attribution-NoDerivatives}"),
    Template("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    Template("all-rights-reserved", "{All rights reserved}"),
    *(
        Template(label, _GNU_NOTICE % (name, version))
        for label, name, version in _GNU_LICENCES
    ),
    *(
        Template(label, "{%s, version %s}" % (name, version))
        for label, name, version in _GNU_LICENCES
    ),
    *(
        Template(label, "{SPDX-License-Identifier: %s}" % identifier)
        for label, identifier in _SPDX_IDENTIFIERS.items()
    ),
)
