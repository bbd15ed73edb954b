"""Standard text of common public licenses and notices, in SPDX template markup.

Each entry is a (label, template) pair. Matching ignores case, punctuation and whitespace.
"""

# Bare license names: less specific than the full text, but ensure a mention is always detected.
BASE_PHRASES = [
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
]

_GNU_GRANT = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}
    General Public License as published by the Free Software Foundation,
    <<beginOptional>>either<<endOptional>> version <<var;name=version;words=2>>
    <<beginOptional>>of the License<<endOptional>>
    <<beginOptional>>, or <<beginOptional>>(at your option)<<endOptional>> any later
    version.<<endOptional>>
"""

_BSD_TERMS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    <<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above
    copyright notice, this list of conditions and the following disclaimer.
    <<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution.
    {third_clause}
    THIS SOFTWARE IS PROVIDED BY <<var;name=provider;words=12>> "AS IS" AND ANY EXPRESS OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS
    FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
"""

_BSD_THIRD_CLAUSE = """
    <<beginOptional>>3.<<endOptional>> Neither the name of <<var;name=holder;words=12>> nor the
    names of its contributors may be used to endorse or promote products derived from this software
    without specific prior written permission.
"""

# Maps Creative Commons license abbreviations to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

NOTICES = [
    (
        "mit",
        """
        <<beginOptional>>Copyright <<var;name=copyright;words=16>><<endOptional>>
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice
        <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all
        copies or substantial portions of the Software.
        """,
    ),
    (
        "apache-2.0",
        """
        Licensed under the Apache License, Version 2.0
        <<beginOptional>>(the "License"); you may not use this <<var;name=work;words=3>> except in
        compliance with the License.<<endOptional>>
        """,
    ),
    ("gpl", _GNU_GRANT.format(kind="")),
    ("lgpl", _GNU_GRANT.format(kind="Lesser")),
    ("agpl", _GNU_GRANT.format(kind="Affero")),
    *(
        (
            f"gpl-{version}.0",
            f"""
            under <<beginOptional>>the terms of<<endOptional>> the GNU General Public License
            <<beginOptional>>as published by the Free Software Foundation,
            <<beginOptional>>either<<endOptional>><<endOptional>> version {version}
            """,
        )
        for version in (2, 3)
    ),
    ("bsd-2-clause", _BSD_TERMS.format(third_clause="")),
    ("bsd-3-clause", _BSD_TERMS.format(third_clause=_BSD_THIRD_CLAUSE)),
    (
        "isc",
        """
        Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this
        software for any purpose with or without fee is hereby granted, provided that the above
        copyright notice and this permission notice appear in all copies.
        """,
    ),
    (
        "mpl-2.0",
        """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        <<beginOptional>>If a copy of the MPL was not distributed with this file<<endOptional>>
        """,
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        (
            f"cc-{short_name.lower()}",
            f"""
            <<beginOptional>>licensed<<endOptional>> under <<beginOptional>>a<<endOptional>>
            <<beginOptional>>the<<endOptional>> {name} <<var;name=version;words=1>>.0
            <<beginOptional>>International<<endOptional>> <<beginOptional>>License<<endOptional>>
            """,
        )
        for short_name, full_name in _CREATIVE_COMMONS.items()
        for name in (f"CC {short_name}", f"Creative Commons {full_name}")
    ),
    (
        "all-rights-reserved",
        "<<beginOptional>>Copyright <<var;name=copyright;words=16>><<endOptional>>"
        " All rights reserved.",
    ),
]
