"""Default license names and notice templates for the license scanner."""

from typing import NamedTuple


class NoticeTemplate(NamedTuple):
    """Reference text of a license notice. Notices in a ``family`` differ by only a few words."""

    family: str
    label: str
    text: str


# Common license names mapped to their labels.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# GNU license versions and Creative Commons variants, keyed by SPDX name.
_GNU_LICENSES = {
    "gpl-2.0": ("General", "2"),
    "gpl-3.0": ("General", "3"),
    "lgpl-2.1": ("Lesser General", "2.1"),
    "lgpl-3.0": ("Lesser General", "3"),
    "agpl-3.0": ("Affero General", "3"),
}
_CC_LICENSES = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_GNU_WORDINGS = (
    "licensed under the GNU {} Public License, version {}",
    "you can redistribute it and/or modify it under the terms of the GNU {} Public License as"
    " published by the Free Software Foundation, either version {} of the License",
)
_CC_WORDINGS = (
    "licensed under CC {short} 4.0",
    "Creative Commons {long} 4.0 International License",
    "creativecommons.org/licenses/{short}/4.0",
)

# Standard notices for other licenses, and sentences unique to their license texts.
_WORDINGS = {
    "all-rights-reserved": ["All rights reserved"],
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "www.apache.org/licenses/LICENSE-2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met"
    ],
    "cc0-1.0": ["CC0 1.0 Universal", "creativecommons.org/publicdomain/zero/1.0"],
    "gfdl": [
        "Permission is granted to copy, distribute and/or modify this document under the terms of"
        " the GNU Free Documentation License"
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted"
    ],
    "mit": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}

TEMPLATES = (
    *(
        NoticeTemplate("gnu", label, wording.format(*format_args))
        for label, format_args in _GNU_LICENSES.items()
        for wording in _GNU_WORDINGS
    ),
    *(
        NoticeTemplate(
            "cc-by",
            f"cc-{short_name}-4.0",
            wording.format(short=short_name, long=full_name),
        )
        for short_name, full_name in _CC_LICENSES.items()
        for wording in _CC_WORDINGS
    ),
    *(
        NoticeTemplate(label, label, text)
        for label, texts in _WORDINGS.items()
        for text in texts
    ),
)
