"""Built-in license reference data: full text for short licenses, digests and standard notices for long ones."""

from __future__ import annotations

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE.
"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
   following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
   following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
   products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
   software. If you use this software in a product, an acknowledgment in the product documentation would be
   appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
   software.
3. This notice may not be removed or altered from any source distribution.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version.
"""

# SPDX identifier -> the standard text, followed by the optional titles that may precede it.
_LICENSE_TEXTS = {
    "0BSD": (_ISC_GRANT + _ISC_DISCLAIMER, "BSD Zero Clause License"),
    "Apache-2.0": (_APACHE_HEADER,),
    "BSD-2-Clause": (_BSD_CONDITIONS + _BSD_DISCLAIMER, "BSD 2-Clause License"),
    "BSD-3-Clause": (
        _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
        "BSD 3-Clause License",
    ),
    "GPL-2.0-or-later": (_GPL_HEADER.format(2),),
    "GPL-3.0-or-later": (_GPL_HEADER.format(3),),
    "ISC": (_ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER, "ISC License"),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved.",),
    "MIT": (_MIT, "MIT License", "The MIT License", "The MIT License (MIT)"),
    "MPL-2.0": (_MPL_HEADER,),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "Zlib": (_ZLIB, "zlib License"),
}

# SPDX identifier -> the aliases used for the license in one-line notices.
_LICENSE_NAMES = {
    "Apache-2.0": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "ISC": ("the ISC License",),
    "MIT": ("the MIT License",),
    "MPL-2.0": (
        "the Mozilla Public License 2.0",
        "the Mozilla Public License, Version 2.0",
    ),
    **{
        f"{abbreviation}-{version}.0-only": (
            f"the GNU {variant} Public License, version {version}",
            f"the {abbreviation}v{version}",
        )
        for abbreviation, variant, version in (
            ("AGPL", "Affero General", 3),
            ("GPL", "General", 2),
            ("GPL", "General", 3),
            ("LGPL", "Lesser General", 3),
        )
    },
    **{
        f"CC-{terms}-{version}": (f"CC {terms} {version}",)
        for terms in ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
        for version in ("3.0", "4.0")
    },
}
_NOTICE_SUBJECTS = ("", "This project is", "This work is")
_NOTICE_VERBS = ("distributed", "licensed", "released")

# SPDX identifier -> SHA-256 digests of the published text in canonical form. Where there are three, the second
# omits the appendix on how to apply the license, and the third also omits the end-of-terms line.
LONG_LICENSE_DIGESTS = {
    "Apache-2.0": (
        "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
        "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
        "4a5c997f699d48a9d5d896407c9483ff173d598244ff0c434b9d500b0a6e23c1",
    ),
    "Artistic-1.0-Perl": (
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    "CC0-1.0": ("f5e38bb9fa55e82c60f92e8102d1a6c98a71e18ece068bbc124274c7c755091e",),
    "GFDL-1.2-only": (
        "addb910c36e51ff5cf47135e4af33f21e95f6538f8d458c6b53548c348146663",
    ),
    "GFDL-1.3-only": (
        "1c69351d70f093fb02eadb6f1093f8d31d33bca853fac3a726baccb111c2fc47",
    ),
    "GPL-1.0-only": (
        "415e1cbe182c8e01d8eef529a7989e725e12684f9996e71989919c2c294624d8",
        "a55397f8727ae7acc389584246534d95bed1ac7c8d39baeafa4eccdb4c20637b",
        "04f488441b2c0a35f6545e2574f88e423ab9275e759fbfebe002fa4f0a55cf49",
    ),
    "GPL-2.0-only": (
        "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
        "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017",
        "fb96b86006f6d79efd8f38a911265e2de1ea25b1493cb02fdd9439f51f3c58ce",
    ),
    "GPL-3.0-only": (
        "e2d23f0a894770c2a18019ed9ba20b06e8ae40e2aca00d1ea6093762e9aaa502",
        "222e7c7957fb48836f9a0c54d074bb5bc75e73d13d6017e74720f9a77cbd331b",
        "4cca172649302b31a075d2de0823b64ff70badac7340af0716db06a8ccb3080e",
    ),
    "LGPL-2.0-only": (
        "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
        "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
        "feb3c60773e0226adb30cc608bf465e4ac145a5a100bccf45efde6aedd90ea48",
    ),
    "LGPL-2.1-only": (
        "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
        "0ec5ba3eab68c067edf446da812751954f31ff047b880d2916dc422818f47123",
    ),
    "LGPL-3.0-only": (
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    ),
    "MPL-1.1": ("ce6de9b024925f113867a3819c79269b5f4bbe97949e356006f61cf092329132",),
    "MPL-2.0": ("8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d",),
}


def get_standard_license_texts() -> list[tuple[str, str]]:
    """Return (SPDX identifier, text) pairs for every built-in license text, SPDX tag and one-line notice."""
    full_texts = [
        (spdx_id, f"{title}\n{text}")
        for spdx_id, (text, *titles) in _LICENSE_TEXTS.items()
        for title in ("", *titles)
    ]
    tags = [
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in sorted({*_LICENSE_TEXTS, *_LICENSE_NAMES})
    ]
    notices = [
        (spdx_id, f"{subject} {verb} under {alias}")
        for spdx_id, aliases in _LICENSE_NAMES.items()
        for alias in aliases
        for subject in _NOTICE_SUBJECTS
        for verb in _NOTICE_VERBS
    ]
    return full_texts + tags + notices
