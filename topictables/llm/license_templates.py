"""Public license texts and notices, keyed by label and written in SPDX License List template syntax."""


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _one_of(name: str, *alternatives: str) -> str:
    return f'<<var;name="{name}";match="{"|".join(alternatives)}">>'


_COPYRIGHT_HOLDER = '<<var;name="holder";match=".+">>'
_GRANT_CLAUSE = (
    _one_of("verb", "licensed", "released", "distributed", "available", "published")
    + " under"
)


def _build_gnu_templates(name: str, version: str) -> list[str]:
    version_pattern = _one_of("version", f"version {version}", f"v{version}")
    return [
        f"{_optional('This work is')} {_GRANT_CLAUSE} {_optional('the terms of')} the GNU {name} License, {version_pattern}",
        f"""{_optional("This program is free software:")} you can redistribute it and/or modify it under the terms
        of the GNU {name} License as published by the Free Software Foundation, {_optional("either")}
        version {version} {_optional("of the License")} {_optional("or (at your option) any later version")}""",
    ]


def _build_creative_commons_templates(code: str, name: str) -> list[str]:
    title = _one_of("title", f"CC {code}", f"Creative Commons {name}")
    version = _one_of("version", "2.0", "2.5", "3.0", "4.0", "License")
    return [
        f"{_GRANT_CLAUSE} {_optional(_one_of('article', 'a', 'the'))} {title} {version} {_optional('International')}"
    ]


_BSD_CONDITIONS = f"""Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: {_optional("1.")} Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. {_optional("2.")} Redistributions
    in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
    in the documentation and/or other materials provided with the distribution."""

_BSD_DISCLAIMER = f"""THIS SOFTWARE IS PROVIDED BY {_COPYRIGHT_HOLDER} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
    ARE DISCLAIMED."""

TEMPLATES = {
    "agpl-3": _build_gnu_templates("Affero General Public", "3"),
    "all-rights-reserved": [
        f"{_optional(f'Copyright {_COPYRIGHT_HOLDER}')} All rights reserved."
    ],
    "apache-2": [
        f"""{_GRANT_CLAUSE} the Apache License, Version 2.0 {_optional("(the License);")}
        {_optional("you may not use this file except in compliance with the License.")}"""
    ],
    "bsd-2-clause": [f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"],
    "bsd-3-clause": [
        f"""{_BSD_CONDITIONS} {_optional("3.")} Neither the name of {_COPYRIGHT_HOLDER} nor the names of its contributors may
        be used to endorse or promote products derived from this software without specific prior written
        permission. {_BSD_DISCLAIMER}"""
    ],
    "cc-by": _build_creative_commons_templates("BY", "Attribution"),
    "cc-by-nc": _build_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "cc-by-nc-nd": _build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "cc-by-nc-sa": _build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "cc-by-nd": _build_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "cc-by-sa": _build_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "gpl-2": _build_gnu_templates("General Public", "2"),
    "gpl-3": _build_gnu_templates("General Public", "3"),
    "isc": [
        f"""Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission notice appear
        in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND {_COPYRIGHT_HOLDER} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
        SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""
    ],
    "lgpl-2.1": _build_gnu_templates("Lesser General Public", "2.1"),
    "lgpl-3": _build_gnu_templates("Lesser General Public", "3"),
    "mit": [
        f"{_GRANT_CLAUSE} {_optional('the terms of')} the MIT License.",
        f"""{_optional("MIT License")} {_optional(f"Copyright {_COPYRIGHT_HOLDER}")} Permission is hereby granted, free of
        charge, to any person obtaining a copy of this software and associated documentation files (the
        "Software"), to deal in the Software without restriction, including without limitation the rights to use,
        copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice {_optional("(including the next paragraph)")} shall be included
        in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY
        OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS
        FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {_COPYRIGHT_HOLDER} BE LIABLE FOR ANY CLAIM, DAMAGES
        OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
        CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ],
    "mpl-2": [
        f"""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        {_optional("If a copy of the MPL was not distributed with this file, You can obtain one")}"""
    ],
    "unlicense": [
        f"""This is free and unencumbered software released into the public domain.
        {_optional("Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software")}"""
    ],
}
