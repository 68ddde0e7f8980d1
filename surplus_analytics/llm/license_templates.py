"""Wording of common licence notices and short licences, as (licence, text).

Phrases in braces tell the licence apart from others with like wording. "Apache" stands for notices
that name no version.
"""

LICENSE_TEMPLATES = [
    ("MIT", "Released under the {MIT} License."),
    ("MIT", "Licensed under the {MIT} License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""),
    ("Apache", "Released under the {Apache License}."),
    ("Apache", "Licensed under the {Apache License}."),
    ("Apache-2.0", "Licensed under the {Apache} License, Version {2.0}."),
    ("Apache-2.0", "{Apache License Version 2.0}, January 2004"),
    ("Apache-2.0", """Licensed under the {Apache} License, Version {2.0} (the "License"); you may not use this file
except in compliance with the License. Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
either express or implied. See the License for the specific language governing permissions and limitations under
the License."""),
    ("GPL-3.0", "This work is licensed under the {GNU General Public License}, version {3}."),
    ("GPL-3.0", "Licensed under the {GNU General Public License} {v3}."),
    ("GPL-3.0", "Licensed under the {GPL v3}."),
    ("GPL-3.0", "Licensed under the {GPLv3}."),
    ("GPL-3.0", "{GNU General Public License Version 3}, 29 June 2007"),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the
{GNU General Public License} as published by the Free Software Foundation, either version {3} of the License, or
(at your option) any later version."""),
    ("GPL-2.0", "This work is licensed under the {GNU General Public License}, version {2}."),
    ("GPL-2.0", "Licensed under the {GNU General Public License} {v2}."),
    ("GPL-2.0", "Licensed under the {GPL v2}."),
    ("GPL-2.0", "Licensed under the {GPLv2}."),
    ("GPL-2.0", "{GNU General Public License Version 2}, June 1991"),
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the
{GNU General Public License} as published by the Free Software Foundation; either version {2} of the License, or
(at your option) any later version."""),
    ("LGPL-3.0", "This work is licensed under the {GNU Lesser General Public License}, version {3}."),
    ("LGPL-3.0", "Licensed under the {GNU Lesser General Public License} {v3}."),
    ("LGPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the
{GNU Lesser General Public License} as published by the Free Software Foundation, either version {3} of the
License, or (at your option) any later version."""),
    ("LGPL-2.1", "This work is licensed under the {GNU Lesser General Public License}, version {2.1}."),
    ("LGPL-2.1", """This library is free software; you can redistribute it and/or modify it under the terms of the
{GNU Lesser General Public License} as published by the Free Software Foundation; either version {2.1} of the
License, or (at your option) any later version."""),
    ("LGPL-2.0", "This work is licensed under the {GNU Library General Public License}, version {2}."),
    ("LGPL-2.0", """This library is free software; you can redistribute it and/or modify it under the terms of the
{GNU Library General Public License} as published by the Free Software Foundation; either version {2} of the
License, or (at your option) any later version."""),
    ("AGPL-3.0", "This work is licensed under the {GNU Affero General Public License}, version {3}."),
    ("AGPL-3.0", "Licensed under the {GNU Affero General Public License} {v3}."),
    ("AGPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the
{GNU Affero General Public License} as published by the Free Software Foundation, either version {3} of the
License, or (at your option) any later version."""),
    ("BSD", "Released under the {BSD} License."),
    ("BSD", "Licensed under the {BSD} License."),
    ("BSD", """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("MPL-2.0", "Licensed under the {Mozilla Public License}, version {2.0}."),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}. If a
copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("Unlicense", "Released under the {Unlicense}."),
    ("Unlicense", "Licensed under the {Unlicense}."),
    ("Unlicense", "This is free and {unencumbered} software released into the public domain."),
    ("CC0-1.0", "Licensed under {CC0 1.0}."),
    ("CC0-1.0", "This work is dedicated to the public domain under {CC0 1.0} Universal."),
    ("CC0-1.0", """To the extent possible under law, the author has {waived all copyright} and related or
neighboring rights to this work."""),
    ("CC-BY-4.0", "Licensed under {CC BY 4.0}."),
    ("CC-BY-4.0", "This work is licensed under a {Creative Commons Attribution 4.0} International License."),
    ("CC-BY-SA-4.0", "Licensed under {CC BY-SA 4.0}."),
    ("CC-BY-SA-4.0", """This work is licensed under a {Creative Commons Attribution-ShareAlike 4.0} International
License."""),
    ("CC-BY-NC-4.0", "Licensed under {CC BY-NC 4.0}."),
    ("CC-BY-NC-4.0", """This work is licensed under a {Creative Commons Attribution-NonCommercial 4.0}
International License."""),
    ("CC-BY-ND-4.0", "Licensed under {CC BY-ND 4.0}."),
    ("CC-BY-ND-4.0", """This work is licensed under a {Creative Commons Attribution-NoDerivatives 4.0}
International License."""),
    ("CC-BY-NC-SA-4.0", "Licensed under {CC BY-NC-SA 4.0}."),
    ("CC-BY-NC-SA-4.0", """This work is licensed under a {Creative Commons Attribution-NonCommercial-ShareAlike
4.0} International License."""),
    ("CC-BY-NC-ND-4.0", "Licensed under {CC BY-NC-ND 4.0}."),
    ("CC-BY-NC-ND-4.0", """This work is licensed under a {Creative Commons Attribution-NonCommercial-NoDerivatives
4.0} International License."""),
]

# A line such as "SPDX-License-Identifier: MIT" names each of these licences.
LICENSE_TEMPLATES += [(name, f"{{SPDX-License-Identifier: {name}}}") for name in dict(LICENSE_TEMPLATES)]
