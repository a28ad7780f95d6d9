r"""Signature rules for licence texts: keyword, label and pattern, from the surest kind to the weakest.

A rule's pattern is tried only in texts that hold its keyword, where white space and hyphens count alike. Texts are lower-cased and white space in
a pattern stands for any gap between words. ``{v}`` stands for an optional word "version" or "v".
"""

#: Machine-readable tags and addresses.
TAGS = r"""
spdx-license | mit | spdx-license-identifier: mit\b
spdx-license | apache-2.0 | spdx-license-identifier: apache-2\.0
spdx-license | gpl-2.0 | spdx-license-identifier: gpl-2\.0
spdx-license | gpl-3.0 | spdx-license-identifier: gpl-3\.0
spdx-license | lgpl-2.1 | spdx-license-identifier: lgpl-2\.1
spdx-license | lgpl-3.0 | spdx-license-identifier: lgpl-3\.0
spdx-license | agpl-3.0 | spdx-license-identifier: agpl-3\.0
spdx-license | bsd-2-clause | spdx-license-identifier: bsd-2-clause
spdx-license | bsd-3-clause | spdx-license-identifier: bsd-3-clause
spdx-license | mpl-2.0 | spdx-license-identifier: mpl-2\.0
spdx-license | isc | spdx-license-identifier: isc\b
spdx-license | epl-2.0 | spdx-license-identifier: epl-2\.0
spdx-license | cc0-1.0 | spdx-license-identifier: cc0-1\.0
spdx-license | unlicense | spdx-license-identifier: unlicense
spdx-license | zlib | spdx-license-identifier: zlib
spdx-license | bsl-1.0 | spdx-license-identifier: bsl-1\.0
opensource.org | mit | opensource\.org/licen[sc]es?/mit\b
opensource.org | apache-2.0 | opensource\.org/licen[sc]es?/apache-2\.0
opensource.org | gpl-2.0 | opensource\.org/licen[sc]es?/gpl-2\.0
opensource.org | gpl-3.0 | opensource\.org/licen[sc]es?/gpl-3\.0
opensource.org | lgpl-2.1 | opensource\.org/licen[sc]es?/lgpl-2\.1
opensource.org | lgpl-3.0 | opensource\.org/licen[sc]es?/lgpl-3\.0
opensource.org | bsd-2-clause | opensource\.org/licen[sc]es?/bsd-2-clause
opensource.org | bsd-3-clause | opensource\.org/licen[sc]es?/bsd-3-clause
opensource.org | isc | opensource\.org/licen[sc]es?/isc
opensource.org | mpl-2.0 | opensource\.org/licen[sc]es?/mpl-2\.0
opensource.org | cddl-1.0 | opensource\.org/licen[sc]es?/cddl
opensource.org | epl-1.0 | opensource\.org/licen[sc]es?/epl-1\.0
opensource.org | artistic-2.0 | opensource\.org/licen[sc]es?/artistic-2\.0
apache.org | apache-2.0 | apache\.org/licen[sc]es/license-2\.0
apache.org | apache-1.1 | apache\.org/licen[sc]es/license-1\.1
gnu.org | gpl-2.0 | gnu\.org/licen[sc]es/(?:old-licenses/)?gpl-2\.0
gnu.org | gpl-3.0 | gnu\.org/licen[sc]es/gpl-3\.0
gnu.org | gpl | gnu\.org/licen[sc]es/gpl\b
gnu.org | lgpl-2.1 | gnu\.org/licen[sc]es/(?:old-licenses/)?lgpl-2\.1
gnu.org | lgpl-3.0 | gnu\.org/licen[sc]es/lgpl-3\.0
gnu.org | agpl-3.0 | gnu\.org/licen[sc]es/agpl
gnu.org | gfdl | gnu\.org/licen[sc]es/fdl
mozilla.org | mpl-2.0 | mozilla\.org/mpl/2\.0
mozilla.org | mpl-1.1 | mozilla\.org/mpl/(?:mpl-)?1\.1
creativecommons.org | cc-by-4.0 | creativecommons\.org/licen[sc]es/by/4\.0
creativecommons.org | cc-by-3.0 | creativecommons\.org/licen[sc]es/by/3\.0
creativecommons.org | cc-by-sa-4.0 | creativecommons\.org/licen[sc]es/by-sa/4\.0
creativecommons.org | cc-by-sa-3.0 | creativecommons\.org/licen[sc]es/by-sa/3\.0
creativecommons.org | cc-by-nc-4.0 | creativecommons\.org/licen[sc]es/by-nc/4\.0
creativecommons.org | cc-by-nc-sa-4.0 | creativecommons\.org/licen[sc]es/by-nc-sa/4\.0
creativecommons.org | cc-by-nc-nd-4.0 | creativecommons\.org/licen[sc]es/by-nc-nd/4\.0
creativecommons.org | cc-by-nd-4.0 | creativecommons\.org/licen[sc]es/by-nd/4\.0
creativecommons.org | cc0-1.0 | creativecommons\.org/publicdomain/zero
creativecommons.org | public-domain | creativecommons\.org/publicdomain/mark
unlicense.org | unlicense | unlicense\.org
wtfpl.net | wtfpl | wtfpl\.net
boost.org | bsl-1.0 | boost\.org/license_1_0
eclipse.org | epl-2.0 | eclipse\.org/legal/epl-(?:2\.0|v20)
eclipse.org | epl-1.0 | eclipse\.org/legal/epl-v10
scripts.sil.org | ofl-1.1 | scripts\.sil\.org/ofl
opendatacommons.org | odbl-1.0 | opendatacommons\.org/licen[sc]es/odbl
opendatacommons.org | odc-by-1.0 | opendatacommons\.org/licen[sc]es/by
opendatacommons.org | pddl-1.0 | opendatacommons\.org/licen[sc]es/pddl
nationalarchives.gov.uk | ogl-uk-3.0 | nationalarchives\.gov\.uk/doc/open-government-licence/version/3
"""

#: Sentences of licence texts and notices, and names with a version.
NOTICES = r"""
free of charge | mit | permission is hereby granted, free of charge, to any person obtaining a copy
without restriction | mit | deal in the software without restriction, including without limitation
for any purpose | isc | permission to use, copy, modify, and(?:/or)? distribute this software for any purpose with or without fee
redistribution | bsd | redistributions? (?:and use )?in source and binary forms?,? with or without modification
redistributions of source | bsd | redistributions of source code must retain the above copyright
endorse | bsd-3-clause | used to endorse or promote products derived from this software
advertising materials | bsd-4-clause | all advertising materials mentioning features or use of this software
apache | apache-2.0 | licensed under the apache licen[sc]e,? {v}2(?:\.0)?
apache | apache-2.0 | apache licen[sc]e,? {v}2(?:\.0)?
apache | apache-2.0 | apache[- ]2\.0
apache | apache-1.1 | apache (?:software )?licen[sc]e,? {v}1\.1
apache | apache-1.0 | apache (?:software )?licen[sc]e,? {v}1\.0
in compliance with the license | apache-2.0 | you may not use this file except in compliance with the license
general public | gpl-3.0 | gnu general public licen[sc]e,? {v}3(?:\.0)?
general public | gpl-2.0 | gnu general public licen[sc]e,? {v}2(?:\.0)?
general public | gpl-1.0 | gnu general public licen[sc]e,? {v}1(?:\.0)?
general public | gpl-3.0 | general public licen[sc]e as published by the free software foundation,? either version 3
general public | gpl-2.0 | general public licen[sc]e as published by the free software foundation;? either version 2
general public | lgpl-3.0 | lesser general public licen[sc]e,? {v}3(?:\.0)?
general public | lgpl-2.1 | lesser general public licen[sc]e,? {v}2\.1
general public | lgpl-2.0 | library general public licen[sc]e,? {v}2(?:\.0)?
general public | agpl-3.0 | affero general public licen[sc]e,? {v}3(?:\.0)?
gpl | gpl-3.0 | \bgpl ?-?{v}3(?:\.0)?\b
gpl | gpl-2.0 | \bgpl ?-?{v}2(?:\.0)?\b
gpl | lgpl-3.0 | \blgpl ?-?{v}3(?:\.0)?\b
gpl | lgpl-2.1 | \blgpl ?-?{v}2\.1\b
gpl | agpl-3.0 | \bagpl ?-?{v}3(?:\.0)?\b
free documentation | gfdl-1.3 | free documentation licen[sc]e,? {v}1\.3
free documentation | gfdl-1.2 | free documentation licen[sc]e,? {v}1\.2
bsd | bsd-2-clause | (?:2|two)[- ]clause bsd
bsd | bsd-3-clause | (?:3|three)[- ]clause bsd
bsd | bsd-4-clause | (?:4|four)[- ]clause bsd
bsd | bsd-2-clause | bsd[- ](?:2|two)[- ]clause
bsd | bsd-3-clause | bsd[- ](?:3|three)[- ]clause
bsd | bsd-2-clause | simplified bsd licen[sc]e
bsd | bsd-3-clause | (?:new|modified|revised) bsd licen[sc]e
bsd | 0bsd | zero[- ]clause bsd
mozilla | mpl-2.0 | mozilla public licen[sc]e,? {v}2(?:\.0)?
mozilla | mpl-1.1 | mozilla public licen[sc]e,? {v}1\.1
mozilla | mpl-1.0 | mozilla public licen[sc]e,? {v}1\.0
eclipse | epl-2.0 | eclipse public licen[sc]e,? (?:- )?{v}2(?:\.0)?
eclipse | epl-1.0 | eclipse public licen[sc]e,? (?:- )?{v}1(?:\.0)?
development and distribution | cddl-1.1 | common development and distribution licen[sc]e,? {v}1\.1
development and distribution | cddl-1.0 | common development and distribution licen[sc]e,? {v}1\.0
common public | cpl-1.0 | common public licen[sc]e,? {v}1\.0
european union | eupl-1.2 | european union public licen[sc]e,? {v}1\.2
european union | eupl-1.1 | european union public licen[sc]e,? {v}1\.1
eupl | eupl-1.2 | \beupl[- ]{v}1\.2
artistic | artistic-2.0 | artistic licen[sc]e,? {v}2(?:\.0)?
artistic | artistic-1.0 | artistic licen[sc]e,? {v}1(?:\.0)?
academic free | afl-3.0 | academic free licen[sc]e,? {v}3(?:\.0)?
academic free | afl-2.1 | academic free licen[sc]e,? {v}2\.1
open software | osl-3.0 | open software licen[sc]e,? {v}3(?:\.0)?
boost | bsl-1.0 | boost software licen[sc]e,? (?:- )?{v}1(?:\.0)?
python software | psf-2.0 | python software foundation licen[sc]e,? {v}2
open font | ofl-1.1 | sil open font licen[sc]e,? {v}1\.1
educational community | ecl-2.0 | educational community licen[sc]e,? {v}2(?:\.0)?
microsoft | ms-pl | microsoft public licen[sc]e
microsoft | ms-rl | microsoft reciprocal licen[sc]e
zope | zpl-2.1 | zope public licen[sc]e,? {v}2\.1
php | php-3.01 | php licen[sc]e,? {v}3\.01
business source | busl-1.1 | business source licen[sc]e,? {v}1\.1
server side | sspl-1.0 | server side public licen[sc]e,? {v}1
elastic | elastic-2.0 | elastic licen[sc]e,? {v}2(?:\.0)?
cc by | cc-by-4.0 | \bcc[- ]by[- ]4\.0
cc by | cc-by-3.0 | \bcc[- ]by[- ]3\.0
cc by | cc-by-2.0 | \bcc[- ]by[- ]2\.0
cc by | cc-by-sa-4.0 | \bcc[- ]by[- ]sa[- ]4\.0
cc by | cc-by-sa-3.0 | \bcc[- ]by[- ]sa[- ]3\.0
cc by | cc-by-nc-4.0 | \bcc[- ]by[- ]nc[- ]4\.0
cc by | cc-by-nc-3.0 | \bcc[- ]by[- ]nc[- ]3\.0
cc by | cc-by-nd-4.0 | \bcc[- ]by[- ]nd[- ]4\.0
cc by | cc-by-nc-sa-4.0 | \bcc[- ]by[- ]nc[- ]sa[- ]4\.0
cc by | cc-by-nc-nd-4.0 | \bcc[- ]by[- ]nc[- ]nd[- ]4\.0
cc0 | cc0-1.0 | \bcc0(?:[- ]1\.0)?\b
creative commons | cc-by-4.0 | creative commons attribution 4\.0
creative commons | cc-by-3.0 | creative commons attribution 3\.0
creative commons | cc-by-sa-4.0 | creative commons attribution[- ]share ?alike 4\.0
creative commons | cc-by-sa-3.0 | creative commons attribution[- ]share ?alike 3\.0
creative commons | cc-by-nc-4.0 | creative commons attribution[- ]non ?commercial 4\.0
creative commons | cc-by-nc-sa-4.0 | creative commons attribution[- ]non ?commercial[- ]share ?alike 4\.0
creative commons | cc-by-nc-nd-4.0 | creative commons attribution[- ]non ?commercial[- ]no ?deriv(?:ative)?s 4\.0
creative commons | cc-by-nd-4.0 | creative commons attribution[- ]no ?deriv(?:ative)?s 4\.0
creative commons | cc0-1.0 | creative commons zero
open data commons | odbl-1.0 | open data commons open database licen[sc]e
open data commons | odc-by-1.0 | open data commons attribution licen[sc]e
open government | ogl-uk-3.0 | open government licen[sc]e,? {v}3(?:\.0)?
open government | ogl-uk-2.0 | open government licen[sc]e,? {v}2(?:\.0)?
released into the public | unlicense | free and unencumbered software released into the public domain
altered source | zlib | altered source versions must be plainly marked as such
what the fuck | wtfpl | do what the fuck you want to public licen[sc]e
used for good | json | shall be used for good, not evil
dual | dual-mit-apache | dual(?:ly)?[- ]licensed under (?:the )?mit and (?:the )?apache
dual | dual-mit-gpl | dual(?:ly)?[- ]licensed under (?:the )?mit and (?:the )?gpl
"""

#: Names without a version.
NAMES = r"""
mit | mit | \bmit licen[sc]e\b
mit | mit | \b(?:licen[sc]ed|released|distributed|available) under (?:the )?mit\b
x11 | x11 | \bx11 licen[sc]e\b
expat | mit | \bexpat licen[sc]e\b
isc | isc | \bisc licen[sc]e\b
apache | apache | \bapache (?:software )?licen[sc]e\b
general public | gpl | \bgnu general public licen[sc]e\b
general public | gpl | \bgeneral public licen[sc]e\b
general public | lgpl | \b(?:lesser|library) general public licen[sc]e\b
general public | agpl | \baffero general public licen[sc]e\b
gpl | gpl | \b(?:gnu )?gpl\b
gpl | lgpl | \b(?:gnu )?lgpl\b
gpl | agpl | \b(?:gnu )?agpl\b
free documentation | gfdl | \bfree documentation licen[sc]e\b
bsd | bsd | \bbsd(?:-style)? licen[sc]e\b
mozilla | mpl | \bmozilla public licen[sc]e\b
eclipse | epl | \beclipse public licen[sc]e\b
eclipse | edl-1.0 | \beclipse distribution licen[sc]e\b
development and distribution | cddl | \bcommon development and distribution licen[sc]e\b
common public | cpl | \bcommon public licen[sc]e\b
common public | cpal-1.0 | \bcommon public attribution licen[sc]e\b
european union | eupl | \beuropean union public licen[sc]e\b
artistic | artistic | \bartistic licen[sc]e\b
academic free | afl | \bacademic free licen[sc]e\b
open software | osl | \bopen software licen[sc]e\b
boost | bsl-1.0 | \bboost software licen[sc]e\b
python software | psf-2.0 | \bpython software foundation licen[sc]e\b
open font | ofl | \bopen font licen[sc]e\b
educational community | ecl | \beducational community licen[sc]e\b
zope | zpl | \bzope public licen[sc]e\b
zlib | zlib | \bzlib(?:/libpng)? licen[sc]e\b
libpng | libpng | \blibpng licen[sc]e\b
openssl | openssl | \bopenssl licen[sc]e\b
postgresql | postgresql | \bpostgresql licen[sc]e\b
php | php | \bphp licen[sc]e\b
ruby | ruby | \bruby licen[sc]e\b
vim | vim | \bvim licen[sc]e\b
unicode | unicode | \bunicode licen[sc]e\b
curl | curl | \bcurl licen[sc]e\b
ncsa | ncsa | \b(?:university of illinois/)?ncsa open source licen[sc]e\b
w3c | w3c | \bw3c (?:software )?(?:notice and )?licen[sc]e\b
q public | qpl-1.0 | \bq public licen[sc]e\b
ibm | ipl-1.0 | \bibm public licen[sc]e\b
intel | intel | \bintel open source licen[sc]e\b
nokia | nokia | \bnokia open source licen[sc]e\b
sun | spl-1.0 | \bsun public licen[sc]e\b
sleepycat | sleepycat | \bsleepycat licen[sc]e\b
beer | beerware | \bbeer-?ware licen[sc]e\b
unlicense | unlicense | \bthe unlicense\b
cecill | cecill | \bcecill(?:-[bc])?\b
mulan | mulanpsl-2.0 | \bmulan (?:permissive software|psl)\b
blue oak | blueoak-1.0.0 | \bblue oak model licen[sc]e\b
business source | busl | \bbusiness source licen[sc]e\b
server side | sspl | \bserver side public licen[sc]e\b
elastic | elastic | \belastic licen[sc]e\b
commons clause | commons-clause | \bcommons clause\b
polyform | polyform | \bpolyform (?:noncommercial|small business|shield|strict|perimeter)\b
creative commons | cc | \bcreative commons(?: licen[sc]e)?\b
cc by | cc-by | \bcc[- ]by\b
cc by | cc-by-sa | \bcc[- ]by[- ]sa\b
cc by | cc-by-nc | \bcc[- ]by[- ]nc\b
cc by | cc-by-nd | \bcc[- ]by[- ]nd\b
cc by | cc-by-nc-sa | \bcc[- ]by[- ]nc[- ]sa\b
cc by | cc-by-nc-nd | \bcc[- ]by[- ]nc[- ]nd\b
open database | odbl | \bopen database licen[sc]e\b
open government | ogl | \bopen government licen[sc]e\b
etalab | etalab | \betalab\b
licence ouverte | etalab | \blicence ouverte\b
rail | openrail | \bopen ?rail(?:-[ms])?\b
llama | llama | \bllama [0-9. ]*community licen[sc]e\b
public domain | public-domain | \b(?:in|into|to) the public domain\b
"""

#: Signs of a licence or of its absence that name none.
HINTS = r"""
all rights | all-rights-reserved | \ball rights reserved\b
proprietary | proprietary | \bproprietary and confidential\b
confidential | proprietary | \bconfidential and proprietary\b
permission | proprietary | \b(?:reproduc\w+|distribut\w+|copied|used) (?:in any form )?without (?:prior )?(?:written )?permission\b
non-commercial | non-commercial | \b(?:for )?non-commercial use only\b
evaluation | evaluation | \bfor evaluation purposes only\b
end user | eula | \bend[- ]user licen[sc]e agreement\b
freeware | freeware | \bfreeware licen[sc]e\b
shareware | shareware | \bshareware licen[sc]e\b
open source | open-source | \bopen[- ]source licen[sc]e\b
see | see-license | \bsee (?:the )?licen[sc]e(?: file)? for (?:details|more)\b
"""

#: Groups of rules with the score of a match, from the highest priority to the lowest.
GROUPS = ((TAGS, 1.0), (NOTICES, 0.9), (NAMES, 0.7), (HINTS, 0.3))
