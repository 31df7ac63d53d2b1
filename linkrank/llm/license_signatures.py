"""Signatures of licences: how their names are written, and sentences that only their texts hold.

Texts are matched with A-Z as a-z and every run of ASCII characters other than
letters and digits as one space, so "GPL-3.0" reads "gpl 3 0".  A column holds
the label, a keyword without which the pattern cannot match, and the pattern.
"""

from __future__ import annotations

#: Names.  ``{v}`` stands for the ways to write "version" before a number.
NAMES = r"""
agpl-3          | affero        | (?:gnu )?affero (?:general public )?licen[sc]e{v}3(?: 0)?
agpl-3          | agpl          | (?:gnu )?agpl{v}3(?: 0)?
agpl-1          | affero        | affero general public licen[sc]e{v}1(?: 0)?
agpl            | affero        | (?:gnu )?affero (?:general public )?licen[sc]e
agpl            | agpl          | (?:gnu )?agpl
lgpl-3          | lesser        | (?:gnu )?lesser general public licen[sc]e{v}3(?: 0)?
lgpl-3          | lgpl          | (?:gnu )?lgpl{v}3(?: 0)?
lgpl-2.1        | lesser        | (?:gnu )?lesser general public licen[sc]e{v}2 1
lgpl-2.1        | lgpl          | (?:gnu )?lgpl{v}2 1
lgpl-2          | library       | (?:gnu )?library general public licen[sc]e{v}2(?: 0)?
lgpl-2          | lgpl          | (?:gnu )?lgpl{v}2(?: 0)?
lgpl            | lesser        | (?:gnu )?lesser general public licen[sc]e
lgpl            | library       | (?:gnu )?library general public licen[sc]e
lgpl            | lgpl          | (?:gnu )?lgpl
gpl-3           | general       | (?:gnu )?general public licen[sc]e{v}3(?: 0)?
gpl-3           | gpl           | (?:gnu )?gpl{v}3(?: 0)?
gpl-2           | general       | (?:gnu )?general public licen[sc]e{v}2(?: 0)?
gpl-2           | gpl           | (?:gnu )?gpl{v}2(?: 0)?
gpl-1           | general       | (?:gnu )?general public licen[sc]e{v}1(?: 0)?
gpl-1           | gpl           | (?:gnu )?gpl{v}1(?: 0)?
gpl             | general       | (?:gnu )?general public licen[sc]e
gpl             | gpl           | (?:gnu )?gpl
gfdl-1.3        | documentation | (?:gnu )?free documentation licen[sc]e{v}1 3
gfdl-1.2        | documentation | (?:gnu )?free documentation licen[sc]e{v}1 2
gfdl            | documentation | (?:gnu )?free documentation licen[sc]e
gfdl            | gfdl          | (?:gnu )?gfdl(?:{v}1 [123])?
apache-2        | apache        | apache(?: software)?(?: licen[sc]e)?{v}2(?: 0)?
apache-1.1      | apache        | apache(?: software)?(?: licen[sc]e)?{v}1 1
apache-1        | apache        | apache(?: software)?(?: licen[sc]e)?{v}1 0
apache          | apache        | apache(?: software)? licen[sc]e
mit-0           | mit no        | mit no attribution(?: licen[sc]e)?
mit             | x11 licen     | (?:the )?mit x11 licen[sc]e
mit             | expat         | (?:mit )?expat licen[sc]e
mit             | mit licen     | mit licen[sc]e
bsd-0           | bsd           | (?:0|zero) clause bsd(?: licen[sc]e)?
bsd-2           | bsd           | (?:2|two) clause (?:free)?bsd(?: licen[sc]e)?
bsd-2           | bsd           | (?:simplified|free) ?bsd licen[sc]e
bsd-3           | bsd           | (?:3|three) clause bsd(?: licen[sc]e)?
bsd-3           | bsd           | (?:new|modified|revised) bsd licen[sc]e
bsd-4           | bsd           | (?:4|four) clause bsd(?: licen[sc]e)?
bsd-2           | bsd           | bsd (?:2|two) clause(?: licen[sc]e)?
bsd-3           | bsd           | bsd (?:3|three) clause(?: licen[sc]e)?
bsd-4           | bsd           | (?:original|old) bsd licen[sc]e
bsd             | bsd           | bsd(?: style)? licen[sc]e
isc             | isc           | isc licen[sc]e
mpl-2           | mozilla       | mozilla public licen[sc]e{v}2(?: 0)?
mpl-1.1         | mozilla       | mozilla public licen[sc]e{v}1 1
mpl-2           | mpl           | mpl{v}2(?: 0)?
mpl-1.1         | mpl           | mpl{v}1 1
mpl             | mozilla       | mozilla public licen[sc]e
epl-2           | eclipse       | eclipse public licen[sc]e{v}2(?: 0)?
epl-1           | eclipse       | eclipse public licen[sc]e{v}1(?: 0)?
epl             | eclipse       | eclipse public licen[sc]e
edl             | eclipse       | eclipse distribution licen[sc]e(?:{v}1(?: 0)?)?
cddl-1.1        | development   | common development and distribution licen[sc]e{v}1 1
cddl-1          | development   | common development and distribution licen[sc]e{v}1 0
cddl            | development   | common development and distribution licen[sc]e
cpl             | common        | common public licen[sc]e(?:{v}1(?: 0)?)?
ipl             | ibm           | ibm public licen[sc]e(?:{v}1(?: 0)?)?
eupl-1.2        | european      | european union public licen[sc]e{v}1 2
eupl-1.2        | eupl          | eupl{v}1 2
eupl            | european      | european union public licen[sc]e
eupl            | eupl          | eupl
osl-3           | open software | open software licen[sc]e{v}3(?: 0)?
osl             | open software | open software licen[sc]e
afl-3           | academic      | academic free licen[sc]e{v}3(?: 0)?
afl             | academic      | academic free licen[sc]e
artistic-2      | artistic      | artistic licen[sc]e{v}2(?: 0)?
artistic        | artistic      | artistic licen[sc]e
bsl-1           | boost         | boost software licen[sc]e(?:{v}1(?: 0)?)?
busl-1.1        | business      | business source licen[sc]e(?:{v}1 1)?
sspl            | server side   | server side public licen[sc]e(?:{v}1)?
elastic-2       | elastic       | elastic licen[sc]e(?:{v}2(?: 0)?)?
zlib            | zlib          | zlib(?: libpng)? licen[sc]e
libpng          | libpng        | libpng licen[sc]e
unlicense       | unlicen       | the unlicen[sc]e
wtfpl           | what the      | do what the fuck you want to public licen[sc]e
wtfpl           | wtfpl         | wtfpl
python-2        | python        | python software foundation licen[sc]e(?:{v}2)?
php-3           | php           | php licen[sc]e(?:{v}3(?: 01?)?)?
ruby            | ruby          | ruby licen[sc]e
postgresql      | postgresql    | postgresql licen[sc]e
openssl         | openssl       | openssl licen[sc]e
ms-pl           | microsoft     | microsoft public licen[sc]e
ms-rl           | microsoft     | microsoft reciprocal licen[sc]e
ncsa            | illinois      | university of illinois ncsa open source licen[sc]e
ofl-1.1         | open font     | (?:sil )?open font licen[sc]e(?:{v}1 1)?
odbl-1          | open database | open database licen[sc]e(?:{v}1(?: 0)?)?
odc-by          | open data     | open data commons attribution licen[sc]e(?:{v}1(?: 0)?)?
pddl            | public domain | public domain dedication and licen[sc]e
ogl-3           | government    | open government licen[sc]e(?:{v}3(?: 0)?)?
cecill          | cecill        | cecill(?: [bc])?(?: licen[sc]e)?(?:{v}[12](?: [01])?)?
openrail        | rail          | (?:creativeml )?open ?rail(?: m)?(?: licen[sc]e)?
llama           | llama         | llama [234](?: [0-9])? community licen[sc]e(?: agreement)?
cc0             | cc0           | cc0(?:{v}1(?: 0)?)?
cc0             | creative      | creative commons zero(?:{v}1(?: 0)?)?
cc-by-nc-sa     | cc by         | cc by nc sa
cc-by-nc-nd     | cc by         | cc by nc nd
cc-by-nc        | cc by         | cc by nc
cc-by-sa        | cc by         | cc by sa
cc-by-nd        | cc by         | cc by nd
cc-by           | cc by         | cc by
cc-by-nc-sa     | creative      | creative commons attribution non ?commercial share ?alike
cc-by-nc-nd     | creative      | creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)?
cc-by-nc        | creative      | creative commons attribution non ?commercial
cc-by-sa        | creative      | creative commons attribution share ?alike
cc-by-nd        | creative      | creative commons attribution no ?deriv(?:ative)?s(?: works)?
cc-by           | creative      | creative commons attribution
cc              | creative      | creative commons licen[sc]e
"""

#: Identifiers after the "SPDX-License-Identifier" tag, with or without a version's suffix.
TAGS = r"""
agpl-3     | agpl 3 0
lgpl-3     | lgpl 3 0
lgpl-2.1   | lgpl 2 1
lgpl-2     | lgpl 2 0
gpl-3      | gpl 3 0
gpl-2      | gpl 2 0
gpl-1      | gpl 1 0
gfdl-1.3   | gfdl 1 3
apache-2   | apache 2 0
apache-1.1 | apache 1 1
mit        | mit
mit-0      | mit 0
bsd-0      | 0bsd
bsd-2      | bsd 2 clause
bsd-3      | bsd 3 clause
bsd-4      | bsd 4 clause
isc        | isc
mpl-2      | mpl 2 0
mpl-1.1    | mpl 1 1
epl-2      | epl 2 0
epl-1      | epl 1 0
cddl-1     | cddl 1 0
cddl-1.1   | cddl 1 1
eupl-1.2   | eupl 1 2
osl-3      | osl 3 0
afl-3      | afl 3 0
artistic-2 | artistic 2 0
bsl-1      | bsl 1 0
busl-1.1   | busl 1 1
sspl       | sspl 1 0
elastic-2  | elastic 2 0
zlib       | zlib
libpng     | libpng(?: 2 0)?
unlicense  | unlicense
wtfpl      | wtfpl
python-2   | (?:python|psf) 2 0
php-3      | php 3 01?
ruby       | ruby
postgresql | postgresql
openssl    | openssl
ms-pl      | ms pl
ms-rl      | ms rl
ncsa       | ncsa
ofl-1.1    | ofl 1 1
odbl-1     | odbl 1 0
odc-by     | odc by 1 0
pddl       | pddl 1 0
ogl-3      | ogl uk 3 0
cc0        | cc0 1 0
cc-by      | cc by [1-4] [05]
cc-by-sa   | cc by sa [1-4] [05]
cc-by-nd   | cc by nd [1-4] [05]
cc-by-nc   | cc by nc [1-4] [05]
cc-by-nc-sa| cc by nc sa [1-4] [05]
cc-by-nc-nd| cc by nc nd [1-4] [05]
"""

#: Sentences of the licences' own texts, and other plain statements of terms.
SENTENCES = r"""
mit        | hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software
isc        | permission to  | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd        | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3      | endorse        | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4      | advertising    | all advertising materials mentioning features or use of this software must display
apache-2   | apache org     | (?:https? )?(?:www )?apache org licenses license 2 0
apache-2   | as is basis    | distributed on an as is basis without warranties or conditions of any kind
gpl        | redistribute it| you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e
gpl-3      | any later      | either version 3 of the licen[sc]e or at your option any later version
gpl-2      | any later      | either version 2 of the licen[sc]e or at your option any later version
gpl        | gnu org        | (?:https? )?(?:www )?gnu org licenses gpl
lgpl       | gnu org        | (?:https? )?(?:www )?gnu org licenses lgpl
agpl       | gnu org        | (?:https? )?(?:www )?gnu org licenses agpl
mpl-2      | source code form | this source code form is subject to the terms of the mozilla public licen[sc]e v 2 0
mpl-2      | mozilla org    | (?:https? )?(?:www )?mozilla org mpl 2 0
bsl-1      | boost org      | (?:https? )?(?:www )?boost org license 1 0
zlib       | origin of this | the origin of this software must not be misrepresented
unlicense  | unencumbered   | this is free and unencumbered software released into the public domain
wtfpl      | want to        | you just do what the fuck you want to
cc-by      | creativecommons | creativecommons org licenses by [1-4] [05]
cc-by-sa   | creativecommons | creativecommons org licenses by sa [1-4] [05]
cc-by-nd   | creativecommons | creativecommons org licenses by nd [1-4] [05]
cc-by-nc   | creativecommons | creativecommons org licenses by nc [1-4] [05]
cc-by-nc-sa| creativecommons | creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc-nd| creativecommons | creativecommons org licenses by nc nd [1-4] [05]
cc0        | creativecommons | creativecommons org publicdomain zero 1 0
ofl-1.1    | reserved font  | reserved font name
postgresql | written agreement | without fee and without a written agreement is hereby granted
proprietary| confidential   | (?:proprietary and confidential|confidential and proprietary)
proprietary| without prior  | may not be (?:copied|reproduced|distributed)(?: [a-z]+){0,8} without prior written (?:permission|consent)
proprietary| unauthori      | unauthori[sz]ed (?:copying|use|distribution|reproduction) (?:of this [a-z]+ )?is (?:strictly )?prohibited
public-domain | public domain | (?:is|are|was|released|placed|dedicated) (?:in|into|to) the public domain
"""
