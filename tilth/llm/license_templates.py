"""License notice templates and phrases used by the license scan."""

from typing import NamedTuple


class Template(NamedTuple):
    """A notice for license ``label``.

    Templates in the same ``family`` have similar wording, so only the best matches among them are reported.
    """

    label: str
    family: str
    text: str


# Phrases that explicitly name a license, mapped to their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_GNU_LICENSES = {"gpl": "GNU", "lgpl": "GNU Lesser", "agpl": "GNU Affero"}
_GNU_NOTICES = (
    "licensed under the {} General Public License",
    "is free software: you can redistribute it and/or modify it under the terms of the {} General Public License"
    " as published by the Free Software Foundation",
)

_COMMONS_LICENSES = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# The standard notices and opening sentences of well-known public licenses.
_NOTICES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
    ),
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License.",
        "under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
        "SPDX-License-Identifier: BSD",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License",
    ),
    "epl": ("Eclipse Public License",),
    "boost": ("Distributed under the Boost Software License, Version 1.0.",),
    "gfdl": ("GNU Free Documentation License",),
    "unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "cc0": ("CC0 1.0 Universal",),
    "all-rights-reserved": ("All rights reserved.",),
}

TEMPLATES = (
    *(
        Template(label, label, text)
        for label, texts in _NOTICES.items()
        for text in texts
    ),
    *(
        Template(label, "gnu", text.format(name))
        for label, name in _GNU_LICENSES.items()
        for text in _GNU_NOTICES
    ),
    *(
        Template(label, "gnu", f"SPDX-License-Identifier: {label}")
        for label in _GNU_LICENSES
    ),
    *(
        Template(label, "commons", text)
        for label, name in _COMMONS_LICENSES.items()
        for version in ("3.0", "4.0")
        for text in (f"{label} {version}", f"Creative Commons {name} {version}")
    ),
)
