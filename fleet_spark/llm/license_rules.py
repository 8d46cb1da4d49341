"""The signatures of the license scan.

One line per license: label | keywords, single words or parts of them, one of which any name holds | SPDX identifier | name as written in prose | web address. Names
and addresses are regular expressions, read without regard to case; a gap in a name stands for
any run of white space, commas, quotes or hyphens.
"""

from __future__ import annotations

LICENSES = r"""
agpl-3.0 | licen,gpl | AGPL-3\.0(?:-only|-or-later)? | (?:gnu )?affero general public license(?: (?:version|v\.?) ?3(?:\.0)?)?|agpl ?v?3 | gnu\.org/licenses/agpl
gpl-2.0 | licen,gpl | GPL-2\.0(?:-only|-or-later|\+)? | (?:gnu )?general public license (?:version|v\.?) ?2(?:\.0)?|gpl ?v?2(?:\.0)? | gnu\.org/licenses/(?:old-licenses/)?gpl-2\.0
gpl-3.0 | licen,gpl | GPL-3\.0(?:-only|-or-later|\+)? | (?:gnu )?general public license (?:version|v\.?) ?3(?:\.0)?|gpl ?v?3(?:\.0)? | gnu\.org/licenses/gpl(?:-3\.0)?
lgpl-2.1 | licen,gpl | LGPL-2\.1(?:-only|-or-later|\+)? | (?:gnu )?lesser general public license (?:version|v\.?) ?2\.1|lgpl ?v?2\.1 | gnu\.org/licenses/(?:old-licenses/)?lgpl-2\.1
lgpl-3.0 | licen,gpl | LGPL-3\.0(?:-only|-or-later|\+)? | (?:gnu )?lesser general public license (?:version|v\.?) ?3(?:\.0)?|lgpl ?v?3(?:\.0)? | gnu\.org/licenses/lgpl(?:-3\.0)?
gfdl | licen,gfdl | GFDL-1\.[1-3](?:-only|-or-later)? | (?:gnu )?free documentation license|gfdl | gnu\.org/(?:licenses/fdl|copyleft/fdl)
apache-1.1 | apache | Apache-1\.1 | apache (?:software )?license (?:version |v\.?)?1\.1 | apache\.org/licenses/license-1\.1
apache-2.0 | apache | Apache-2\.0 | apache (?:software )?license (?:version |v\.?)?2(?:\.0)?|apache 2\.0 | apache\.org/licenses/license-2\.0
mit-0 | attribution | MIT-0 | mit no attribution(?: license)? | opensource\.org/licenses?/mit-0
mit | licen,permission | MIT | mit license|expat license|permission is hereby granted free of charge to any person obtaining a copy | opensource\.org/licenses?/mit
bsd-2-clause | bsd | BSD-2-Clause | (?:simplified bsd|free ?bsd|bsd 2 clause|2 clause bsd)(?: license)? | opensource\.org/licenses?/bsd-2-clause
bsd-3-clause | bsd,contributors | BSD-3-Clause | (?:new bsd|modified bsd|bsd 3 clause|3 clause bsd)(?: license)?|neither the name of (?s:.{1,80}?) nor the names of its contributors | opensource\.org/licenses?/bsd-3-clause
bsd-4-clause | bsd,advertising | BSD-4-Clause | (?:original bsd|bsd 4 clause|4 clause bsd)(?: license)?|all advertising materials mentioning features | spdx\.org/licenses/bsd-4-clause
isc | licen,permission | ISC | isc license|permission to use copy modify and(?:/or)? distribute this software for any purpose | opensource\.org/licenses?/isc
mpl-1.1 | licen,mpl | MPL-1\.1 | mozilla public license (?:version |v\.?)?1\.1|mpl 1\.1 | mozilla\.org/mpl/(?:mpl-)?1\.1
mpl-2.0 | licen,mpl | MPL-2\.0 | mozilla public license (?:version |v\.?)?2(?:\.0)?|mpl 2\.0 | mozilla\.org/mpl/(?:mpl/)?2\.0
epl-1.0 | licen | EPL-1\.0 | eclipse public license (?:version |v\.?)?1(?:\.0)? | eclipse\.org/legal/epl-v?10
epl-2.0 | licen | EPL-2\.0 | eclipse public license (?:version |v\.?)?2(?:\.0)? | eclipse\.org/legal/epl-(?:v20|2\.0)
edl-1.0 | licen | EDL-1\.0 | eclipse distribution license | eclipse\.org/org/documents/edl
cddl-1.0 | licen,cddl | CDDL-1\.0 | common development and distribution license(?: (?:version |v\.?)?1\.0)?|cddl | opensource\.org/licenses?/cddl
cpl-1.0 | licen | CPL-1\.0 | common public license(?: (?:version |v\.?)?1\.0)? | opensource\.org/licenses?/cpl
eupl-1.2 | licen,eupl | EUPL-1\.[12] | european union public licen[cs]e|eupl | joinup\.ec\.europa\.eu/.{0,60}eupl
artistic-1.0 | licen | Artistic-1\.0(?:-Perl)? | artistic license 1(?:\.0)? | opensource\.org/licenses?/artistic-license-1
artistic-2.0 | licen | Artistic-2\.0 | artistic license(?: 2(?:\.0)?)? | opensource\.org/licenses?/artistic-license-2
zlib | licen,warranty | Zlib | zlib(?:/libpng)? license|this software is provided as is without any express or implied warranty | opensource\.org/licenses?/zlib
libpng | licen | libpng-2\.0 | png reference library license | libpng\.org/pub/png/src/libpng-license
boost | licen | BSL-1\.0 | boost software license(?: (?:version )?1\.0)? | boost\.org/license_1_0
unlicense | licen,unencumbered | Unlicense | the unlicense|this is free and unencumbered software released into the public domain | unlicense\.org
wtfpl | licen,wtfpl | WTFPL | do what the f\w+ you want to public license|wtfpl | wtfpl\.net
0bsd | bsd | 0BSD | zero clause bsd(?: license)?|bsd zero clause(?: license)? | opensource\.org/licenses?/0bsd
postgresql | licen | PostgreSQL | postgresql licen[cs]e | postgresql\.org/about/licen[cs]e
python | licen | (?:PSF-2\.0|Python-2\.0) | python software foundation license|psf license | docs\.python\.org/.{0,20}license
php | licen | PHP-3\.0?1? | php license(?: (?:version )?3\.0?1?)? | php\.net/license
ruby | licen | Ruby | ruby license | ruby-lang\.org/.{0,20}license
openssl | licen | OpenSSL | openssl license | openssl\.org/source/license
ofl-1.1 | licen | OFL-1\.1 | sil open font license|open font license | scripts\.sil\.org/ofl
odbl | licen,odbl | ODbL-1\.0 | open (?:data commons open )?database license|odbl | opendatacommons\.org/licenses/odbl
odc-by | licen | ODC-By-1\.0 | open data commons attribution license | opendatacommons\.org/licenses/by
pddl | licen | PDDL-1\.0 | public domain dedication and licen[cs]e | opendatacommons\.org/licenses/pddl
ms-pl | licen | MS-PL | microsoft public license|ms pl license | opensource\.org/licenses?/ms-pl
ms-rl | licen | MS-RL | microsoft reciprocal license | opensource\.org/licenses?/ms-rl
sspl | licen,sspl | SSPL-1\.0 | server side public license|sspl | mongodb\.com/licensing/server-side-public-license
busl | licen | BUSL-1\.1 | business source license(?: 1\.1)? | mariadb\.com/bsl11
elastic | licen | Elastic-2\.0 | elastic license(?: 2\.0)? | elastic\.co/licensing/elastic-license
cecill | cecill | CECILL-2\.[01] | cecill(?: free software license)? | cecill\.info
upl | licen | UPL-1\.0 | universal permissive license | opensource\.org/licenses?/upl
afl-3.0 | licen | AFL-3\.0 | academic free license | opensource\.org/licenses?/afl
osl-3.0 | licen | OSL-3\.0 | open software license | opensource\.org/licenses?/osl
ncsa | licen | NCSA | (?:university of illinois/)?ncsa open source license | opensource\.org/licenses?/ncsa
cc0 | cc,creative | CC0-1\.0 | cc0(?: 1\.0)?(?: universal)?|creative commons zero | creativecommons\.org/publicdomain/zero
cc-by-nc-nd | cc,creative | CC-BY-NC-ND-[1-4]\.[05] | (?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial) (?:nd|no ?deriv\w*)(?: [1-4]\.[05])? | creativecommons\.org/licenses/by-nc-nd
cc-by-nc-sa | cc,creative | CC-BY-NC-SA-[1-4]\.[05] | (?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial) (?:sa|share ?alike)(?: [1-4]\.[05])? | creativecommons\.org/licenses/by-nc-sa
cc-by-nc | cc,creative | CC-BY-NC-[1-4]\.[05] | (?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial)(?: [1-4]\.[05])? | creativecommons\.org/licenses/by-nc(?!-)
cc-by-nd | cc,creative | CC-BY-ND-[1-4]\.[05] | (?:cc|creative commons) (?:by|attribution) (?:nd|no ?deriv\w*)(?: [1-4]\.[05])? | creativecommons\.org/licenses/by-nd(?!-)
cc-by-sa | cc,creative | CC-BY-SA-[1-4]\.[05] | (?:cc|creative commons) (?:by|attribution) (?:sa|share ?alike)(?: [1-4]\.[05])? | creativecommons\.org/licenses/by-sa(?!-)
cc-by | cc,creative | CC-BY-[1-4]\.[05] | (?:cc|creative commons) (?:by|attribution)(?: [1-4]\.[05])? | creativecommons\.org/licenses/by(?!-)
public-domain | domain | LicenseRef-public-domain | (?:released|placed|dedicated) (?:in|into|to) the public domain | creativecommons\.org/publicdomain/mark
proprietary | reserved,proprietary,copied,reproduced,redistributed | LicenseRef-proprietary | all rights reserved|proprietary and confidential|may not be (?:copied|reproduced|redistributed) | eula\.(?:html?|txt|pdf)
"""

# How a license is named, strongest evidence last: the form's rank is its priority.
FORMS = ("name", "notice", "address", "tag")
CONFIDENCE = (0.6, 0.8, 0.9, 1.0)
