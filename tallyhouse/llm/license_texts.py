"""Names and standard notices of common public licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice template. Key phrases, in square brackets, must match word for word."""

    label: str
    text: str


# Phrases that identify a license family anywhere in a text.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# GNU license label -> (words between "GNU" and "Public License", version).
_GNU_VARIANTS = {
    "gpl-2.0": ("General", "2"),
    "gpl-3.0": ("General", "3"),
    "lgpl-2.1": ("Lesser General", "2.1"),
    "lgpl-3.0": ("Lesser General", "3"),
    "agpl-3.0": ("Affero General", "3"),
}
_GNU_NOTICES = (
    "Licensed under the [GNU {} Public License], [version {}].",
    """This program is free software: you can redistribute it and/or modify it under the terms of
    the [GNU {} Public License] as published by the Free Software Foundation, either [version {}] of
    the License, or (at your option) any later version.""",
)

# Creative Commons license abbreviation -> full name.
_CREATIVE_COMMONS_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_NOTICES = (
    "Licensed under [CC {0} 4.0].",
    "This work is licensed under a [Creative Commons {1} 4.0] International License.",
)

_BSD_NOTICE = """[Redistribution and use in source and binary forms], with or without modification, are
    permitted provided that the following conditions are met: Redistributions of source code [must
    retain] the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form [must reproduce] the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

TEMPLATES = (
    *(
        Template(label, notice.format(*variant))
        for label, variant in _GNU_VARIANTS.items()
        for notice in _GNU_NOTICES
    ),
    *(
        Template(f"cc-{abbreviation.lower()}-4.0", notice.format(abbreviation, name))
        for abbreviation, name in _CREATIVE_COMMONS_VARIANTS.items()
        for notice in _CREATIVE_COMMONS_NOTICES
    ),
    Template("apache-2.0", "Licensed under the [Apache License], Version [2.0]."),
    Template(
        "apache-2.0",
        """Licensed under the [Apache License], Version [2.0] (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
    ),
    Template("mit", "Released under the [MIT License]."),
    Template(
        "mit",
        """[Permission is hereby granted, free of charge], to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        [without restriction], including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    Template("bsd-2-clause", _BSD_NOTICE),
    Template(
        "bsd-3-clause",
        f"""{_BSD_NOTICE} Neither the name of the copyright holder nor the names of its contributors may be
        used to [endorse or promote] products derived from this software without specific prior
        written permission.""",
    ),
    Template(
        "isc",
        """[Permission to use, copy, modify], and/or distribute this software for any purpose [with
        or without fee] is hereby granted, provided that the above copyright notice and this
        permission notice [appear in all copies].""",
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0].",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered] software released into the [public domain].",
    ),
    Template(
        "cc0-1.0",
        """To the extent possible under law, the author has [waived all copyright] and related or
        neighboring rights to this work.""",
    ),
    Template("all-rights-reserved", "[All rights reserved]."),
)
