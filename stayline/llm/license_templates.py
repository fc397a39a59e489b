"""Templates for matching well-known public licences and their notices.

``[...]`` marks optional text, ``(a|b)`` matches either alternative, and ``<name:2-9>`` matches any
two to nine words. All other text is required. Matching ignores case, punctuation and whitespace.
"""

from typing import NamedTuple


class Template(NamedTuple):
    name: str
    label: str
    markup: str


# Short phrases that identify a licence anywhere in a document.
BASE_PHRASES = (
    Template("mit-phrase", "mit", "under the MIT license"),
    Template("apache-2-phrase", "apache-2", "Apache License, Version 2"),
    Template("cc-by-nc-phrase", "cc-by-nc", "CC BY-NC"),
)

_LICENSE = "(license|licence)"
_PUBLISHED_BY_FSF = "[as published by the Free Software Foundation] [either]"


def _build_gnu_template(label: str, title: str, version: str) -> Template:
    markup = f"GNU {title} Public {_LICENSE} {_PUBLISHED_BY_FSF} (version {version}|v{version})"
    return Template(f"{label}-notice", label, markup)


def _build_creative_commons_template(
    label: str, abbreviation: str, terms: str
) -> Template:
    markup = f"(CC {abbreviation}|Creative Commons {terms}) (1.0|2.0|2.5|3.0|4.0)"
    return Template(f"{label}-notice", label, markup)


_NON_COMMERCIAL = "(NonCommercial|Non-Commercial)"
_SHARE_ALIKE = "(ShareAlike|Share-Alike)"
_NO_DERIVATIVES = "(NoDerivatives|NoDerivs|No Derivatives)"

NOTICES = (
    Template("mit-notice", "mit", f"under the terms of the MIT {_LICENSE}"),
    Template(
        "apache-2-notice",
        "apache-2",
        """Licensed under the Apache License, Version 2.0 [the "License"]; you may not use this
        <subject:1-3> except in compliance with the License.""",
    ),
    _build_gnu_template("gpl-2", "General", "2"),
    _build_gnu_template("gpl-3", "General", "3"),
    _build_gnu_template("lgpl-2", "(Lesser|Library) General", "2"),
    _build_gnu_template("lgpl-3", "Lesser General", "3"),
    _build_gnu_template("agpl-3", "Affero General", "3"),
    Template("mpl-2-notice", "mpl-2", f"Mozilla Public {_LICENSE} [(version|v.)] 2.0"),
    _build_creative_commons_template("cc-by", "BY", "Attribution"),
    _build_creative_commons_template(
        "cc-by-sa", "BY-SA", f"Attribution {_SHARE_ALIKE}"
    ),
    _build_creative_commons_template(
        "cc-by-nd", "BY-ND", f"Attribution {_NO_DERIVATIVES}"
    ),
    _build_creative_commons_template(
        "cc-by-nc", "BY-NC", f"Attribution {_NON_COMMERCIAL}"
    ),
    _build_creative_commons_template(
        "cc-by-nc-sa", "BY-NC-SA", f"Attribution {_NON_COMMERCIAL} {_SHARE_ALIKE}"
    ),
    _build_creative_commons_template(
        "cc-by-nc-nd", "BY-NC-ND", f"Attribution {_NON_COMMERCIAL} {_NO_DERIVATIVES}"
    ),
    Template("cc0-notice", "cc0", "(CC0 1.0|Creative Commons Zero) [Universal]"),
    Template("reserved-notice", "all-rights-reserved", "All rights reserved."),
)

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    <bullet:0-1> Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer.
    <bullet:0-1> Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""
_BSD_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY <holder:1-15> "AS IS"'

GRANTS = (
    Template(
        "mit-text",
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of
        <work:1-12> to deal in the (Software|Materials) without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
        sell copies of the (Software|Materials), and to permit persons to whom the
        (Software is|Materials are) furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice [including the next paragraph] shall
        be included in all copies or substantial portions of the (Software|Materials).""",
    ),
    Template("bsd-2-text", "bsd-2-clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    Template(
        "bsd-3-text",
        "bsd-3-clause",
        f"""{_BSD_CONDITIONS}
        <bullet:0-1> Neither the name of <holder:1-15> nor the names of its contributors may be used
        to endorse or promote products derived from this software without specific prior written
        permission. {_BSD_DISCLAIMER}""",
    ),
    Template(
        "isc-text",
        "isc",
        """Permission to use, copy, modify, and [or] distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    ),
    Template(
        "unlicense-text",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = BASE_PHRASES + NOTICES + GRANTS
