"""Signatures of licences, tried in this order.

A line reads ``label | keyword | pattern``. Patterns see a text's words in lower
case with one space between them, so ``v3.0`` reads ``v3 0``; they match whole
words. The keyword is a word that every match contains. Each label also has a
tag rule (``SPDX-License-Identifier: label``), made from its name.
"""

from __future__ import annotations

# Full and short names with a version, and sentences from the texts of particular licences.
EXACT = r"""
agpl-3.0-only | affero | affero general public license (as published by the free software foundation )?(version |v)3( 0)? only
agpl-3.0-or-later | affero | affero general public license (version |v)?3( 0)? or (any )?later
agpl-3.0 | affero | (gnu )?affero general public license (version |v)?3( 0)?
agpl-1.0 | affero | affero general public license (version |v)?1( 0)?
lgpl-2.0 | library | (gnu )?library general public license (version |v)?2( 0)?
lgpl-2.1-or-later | lesser | (gnu )?lesser general public license (version |v)?2 1 or (any )?later
lgpl-2.1 | lesser | (gnu )?lesser general public license (version |v)?2 1
lgpl-3.0-or-later | lesser | (gnu )?lesser general public license (version |v)?3( 0)? or (any )?later
lgpl-3.0 | lesser | (gnu )?lesser general public license (version |v)?3( 0)?
gpl-2.0-or-later | general | (gnu )?general public license (version |v)?2( 0)? or (any )?later
gpl-3.0-or-later | general | (gnu )?general public license (version |v)?3( 0)? or (any )?later
gpl-1.0 | general | (gnu )?general public license (version |v)?1( 0)?
gpl-2.0 | general | (gnu )?general public license (version |v)?2( 0)?
gpl-3.0 | general | (gnu )?general public license (version |v)?3( 0)?
gpl-2.0 | gplv2 | gplv2
gpl-3.0 | gplv3 | gplv3
lgpl-2.1 | lgplv2 | lgplv2( 1)?
lgpl-3.0 | lgplv3 | lgplv3
agpl-3.0 | agplv3 | agplv3
gfdl-1.1 | documentation | (gnu )?free documentation license (version |v)?1 1
gfdl-1.2 | documentation | (gnu )?free documentation license (version |v)?1 2
gfdl-1.3 | documentation | (gnu )?free documentation license (version |v)?1 3
apache-1.0 | apache | apache (software )?license (version |v)?1 0
apache-1.1 | apache | apache (software )?license (version |v)?1 1
apache-2.0 | apache | apache (software )?license (version |v)?2( 0)?
apache-2.0 | apache | www apache org licenses license 2 0
mpl-1.0 | mozilla | mozilla public license (version |v)?1 0
mpl-1.1 | mozilla | mozilla public license (version |v)?1 1
mpl-2.0 | mozilla | mozilla public license (version |v)?2( 0)?
epl-1.0 | eclipse | eclipse public license (version |v)?1( 0)?
epl-2.0 | eclipse | eclipse public license (version |v)?2( 0)?
cddl-1.0 | distribution | common development and distribution license (version |v)?1 0
cddl-1.1 | distribution | common development and distribution license (version |v)?1 1
eupl-1.1 | european | european union public licen[cs]e (version |v)?1 1
eupl-1.2 | european | european union public licen[cs]e (version |v)?1 2
cecill-2.1 | cecill | cecill (free software )?(license )?(agreement )?(version |v)?2 1
cecill-b | cecill | cecill b
cecill-c | cecill | cecill c
artistic-1.0 | artistic | artistic license (version |v)?1( 0)?
artistic-2.0 | artistic | artistic license (version |v)?2( 0)?
bsl-1.0 | boost | boost software license (version |v)?1( 0)?
busl-1.1 | business | business source license (version |v)?1 1
sspl-1.0 | server | server side public license (version |v)?1
elastic-2.0 | elastic | elastic license (version |v)?2( 0)?
osl-3.0 | open | open software license (version |v)?3( 0)?
afl-2.1 | academic | academic free license (version |v)?2 1
afl-3.0 | academic | academic free license (version |v)?3( 0)?
ofl-1.1 | font | sil open font license (version |v)?1 1
odbl-1.0 | database | open (data commons )?(open )?database license (version |v)?1( 0)?
odc-by-1.0 | attribution | open data commons attribution license (version |v)?1( 0)?
pddl-1.0 | dedication | public domain dedication and license (version |v)?1( 0)?
python-2.0 | python | python software foundation license (version |v)?2
php-3.01 | php | php license (version |v)?3 01
zpl-2.1 | zope | zope public license (version |v)?2 1
cpl-1.0 | common | common public license (version |v)?1( 0)?
ipl-1.0 | ibm | ibm public license (version |v)?1( 0)?
apsl-2.0 | apple | apple public source license (version |v)?2( 0)?
lppl-1.3c | latex | latex project public license (version |v)?1 3c?
ms-pl | microsoft | microsoft public license
ms-rl | microsoft | microsoft reciprocal license
bsd-4-clause | clause | (bsd )?(4|four) clause (bsd )?license
bsd-3-clause | clause | (bsd )?(3|three) clause (bsd )?license
bsd-2-clause | clause | (bsd )?(2|two) clause (bsd )?license
bsd-3-clause | modified | modified bsd license
bsd-2-clause | simplified | simplified bsd license
bsd-2-clause | freebsd | freebsd license
0bsd | 0bsd | 0bsd
0bsd | zero | zero clause bsd( license)?
cc0-1.0 | cc0 | cc0( 1 0)?
cc0-1.0 | zero | creative commons zero( (version |v)?1 0)?
cc-by-nc-nd-4.0 | nd | cc by nc nd 4 0
cc-by-nc-sa-4.0 | nc | cc by nc sa 4 0
cc-by-nc-4.0 | nc | cc by nc 4 0
cc-by-nd-4.0 | nd | cc by nd 4 0
cc-by-sa-4.0 | sa | cc by sa 4 0
cc-by-4.0 | cc | cc by 4 0
cc-by-nc-nd-3.0 | nd | cc by nc nd 3 0
cc-by-nc-sa-3.0 | nc | cc by nc sa 3 0
cc-by-nc-3.0 | nc | cc by nc 3 0
cc-by-nd-3.0 | nd | cc by nd 3 0
cc-by-sa-3.0 | sa | cc by sa 3 0
cc-by-3.0 | cc | cc by 3 0
cc-by-nc-nd-4.0 | commons | creative commons attribution non ?commercial no ?deriv(ative)?s? 4 0
cc-by-nc-sa-4.0 | commons | creative commons attribution non ?commercial share ?alike 4 0
cc-by-nc-4.0 | commons | creative commons attribution non ?commercial 4 0
cc-by-nd-4.0 | commons | creative commons attribution no ?deriv(ative)?s? 4 0
cc-by-sa-4.0 | commons | creative commons attribution share ?alike 4 0
cc-by-4.0 | commons | creative commons attribution 4 0
cc-by-sa-3.0 | commons | creative commons attribution share ?alike 3 0
cc-by-3.0 | commons | creative commons attribution 3 0
cc-by-4.0 | creativecommons | creativecommons org licenses by 4 0
cc-by-sa-4.0 | creativecommons | creativecommons org licenses by sa 4 0
cc-by-nc-4.0 | creativecommons | creativecommons org licenses by nc 4 0
cc-by-nd-4.0 | creativecommons | creativecommons org licenses by nd 4 0
cc0-1.0 | creativecommons | creativecommons org publicdomain zero 1 0
mit | permission | permission is hereby granted free of charge to any person obtaining a copy
mit-0 | attribution | mit no attribution( license)?
isc | permission | permission to use copy modify and or distribute this software for any purpose with or without fee
bsd-3-clause | endorse | neither the name of( [^ ]+){1,12} nor the names of its contributors may be used to endorse
bsd-2-clause | redistribution | redistribution and use in source and binary forms with or without modification are permitted
zlib | warranty | this software is provided as is without any express or implied warranty in no event will the authors
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | fuck | do what the fuck you want to public license
gpl-2.0-or-later | redistribute | you can redistribute it and or modify it under the terms of the gnu general public license as published by( [^ ]+){1,8} version 2
gpl-3.0-or-later | redistribute | you can redistribute it and or modify it under the terms of the gnu general public license as published by( [^ ]+){1,8} version 3
agpl-3.0-or-later | agpl | agpl (version |v ?)?3( 0)? or (any )?later
agpl-3.0 | agpl | agpl (version |v ?)?3( 0)?( only)?
lgpl-2.0-or-later | lgpl | lgpl (version |v ?)?2( 0)? or (any )?later
lgpl-2.0 | lgpl | lgpl (version |v ?)?2( 0)?( only)?
lgpl-2.1-or-later | lgpl | lgpl (version |v ?)?2 1 or (any )?later
lgpl-2.1 | lgpl | lgpl (version |v ?)?2 1( only)?
lgpl-3.0-or-later | lgpl | lgpl (version |v ?)?3( 0)? or (any )?later
lgpl-3.0 | lgpl | lgpl (version |v ?)?3( 0)?( only)?
gpl-1.0 | gpl | gpl (version |v ?)?1( 0)?( only)?
gpl-2.0-or-later | gpl | (gnu )?gpl (version |v ?)?2( 0)? or (any )?later
gpl-2.0 | gpl | (gnu )?gpl (version |v ?)?2( 0)?( only)?
gpl-3.0-or-later | gpl | (gnu )?gpl (version |v ?)?3( 0)? or (any )?later
gpl-3.0 | gpl | (gnu )?gpl (version |v ?)?3( 0)?( only)?
gpl-2.0 | gpl2 | gpl2
gpl-3.0 | gpl3 | gpl3
lgpl-2.1 | lgpl21 | lgpl21
lgpl-3.0 | lgpl3 | lgpl3
agpl-3.0 | agpl3 | agpl3
gfdl-1.1 | gfdl | gfdl (version |v ?)?1 1
gfdl-1.2 | gfdl | gfdl (version |v ?)?1 2
gfdl-1.3 | gfdl | gfdl (version |v ?)?1 3
gfdl-1.3 | fdl | (gnu )?fdl (version |v ?)?1 3
apache-1.0 | apache | apache 1 0
apache-1.1 | apache | apache 1 1
apache-2.0 | apache | apache (version |v ?)?2 0( licen[cs]ed?)?
apache-2.0 | apache | apache (version |v ?)?2 licen[cs]ed?
apache-2.0 | apache | apache (software )?licen[cs]e v(ersion)? 2( 0)?
apache-2.0 | apachev2 | apachev2
apache-2.0 | apache2 | apache2 licen[cs]ed?
apache-2.0 | asl | asl (version |v ?)?2( 0)?
apache-2.0 | alv2 | alv2
mpl-1.0 | mpl | mpl (version |v ?)?1 0
mpl-1.1 | mpl | mpl (version |v ?)?1 1
mpl-2.0 | mpl | mpl (version |v ?)?2( 0)?
mpl-2.0 | mplv2 | mplv2( 0)?
mpl-1.1 | mozilla | mozilla public license v 1 1
mpl-2.0 | mozilla | mozilla public license v 2 0
epl-1.0 | epl | epl ((version |v ?)1( 0)?|1 0)
epl-2.0 | epl | epl ((version |v ?)2( 0)?|2 0)
epl-1.0 | eclipse | eclipse public license v 1 0
epl-2.0 | eclipse | eclipse public license v 2 0
edl-1.0 | eclipse | eclipse distribution license( (version |v ?)?1( 0)?)?
edl-1.0 | edl | edl (version |v ?)?1 0
cddl-1.0 | cddl | cddl (version |v ?)?1 0
cddl-1.1 | cddl | cddl (version |v ?)?1 1
eupl-1.0 | eupl | eupl (version |v ?)?1 0
eupl-1.1 | eupl | eupl (version |v ?)?1 1
eupl-1.2 | eupl | eupl (version |v ?)?1 2
cecill-1.0 | cecill | cecill (version |v ?)?1 0
cecill-2.0 | cecill | cecill (version |v ?)?2 0
artistic-1.0 | artistic | artistic (version |v ?)?1 0
artistic-2.0 | artistic | artistic (version |v ?)?2 0
bsl-1.0 | bsl | bsl (version |v ?)?1 0
busl-1.1 | busl | busl (version |v ?)?1 1
busl-1.1 | bsl | bsl (version |v ?)?1 1
sspl-1.0 | sspl | sspl (version |v ?)?1( 0)?
elastic-2.0 | elastic | elastic 2 0
elastic-2.0 | elv2 | elv2
osl-1.0 | osl | osl (version |v ?)?1 0
osl-2.1 | osl | osl (version |v ?)?2 1
osl-3.0 | osl | osl (version |v ?)?3( 0)?
afl-2.1 | afl | afl (version |v ?)?2 1
afl-3.0 | afl | afl ((version |v ?)3( 0)?|3 0)
ofl-1.0 | ofl | (sil )?ofl (version |v ?)?1 0
ofl-1.1 | ofl | (sil )?ofl (version |v ?)?1 1
odbl-1.0 | odbl | odbl (version |v ?)?1 0
odc-by-1.0 | odc | odc by( (version |v ?)?1 0)?
pddl-1.0 | pddl | pddl( (version |v ?)?1 0)?
python-2.0 | psf | psf (license )?(version |v ?)?2( 0)?
python-2.0 | python | python 2 0 license
php-3.0 | php | php license (version |v ?)?3 0
php-3.01 | php | php 3 01
zpl-2.0 | zpl | zpl (version |v ?)?2 0
zpl-2.1 | zpl | zpl (version |v ?)?2 1
cpl-1.0 | cpl | cpl (version |v ?)?1 0
ipl-1.0 | ipl | ipl (version |v ?)?1 0
cpal-1.0 | cpal | cpal( (version |v ?)?1 0)?
cpal-1.0 | attribution | common public attribution license( (version |v ?)?1( 0)?)?
apsl-1.2 | apsl | apsl (version |v ?)?1 2
apsl-2.0 | apsl | apsl (version |v ?)?2( 0)?
lppl-1.3c | lppl | lppl (version |v ?)?1 3c?
ms-pl | pl | ms pl
ms-rl | rl | ms rl
qpl-1.0 | qpl | qpl( (version |v ?)?1 0)?
qpl-1.0 | q | q public license( (version |v ?)?1 0)?
rpl-1.5 | reciprocal | reciprocal public license( (version |v ?)?1 5)?
spl-1.0 | sun | sun public license( (version |v ?)?1 0)?
sissl | sun | sun industry standards source license
nposl-3.0 | profit | non profit open software license( (version |v ?)?3( 0)?)?
ecl-2.0 | educational | educational community license( (version |v ?)?2( 0)?)?
ecl-2.0 | ecl | ecl (version |v ?)?2 0
mulanpsl-2.0 | mulan | mulan (permissive software license|psl) ?(version |v ?)?2( 0)?
mulanpsl-2.0 | mulanpsl | mulanpsl 2 0
blueoak-1.0.0 | oak | blue oak model license( 1 0 0)?
blueoak-1.0.0 | blueoak | blueoak 1 0 0
polyform-noncommercial-1.0.0 | polyform | polyform noncommercial( license)?( 1 0 0)?
polyform-small-business-1.0.0 | polyform | polyform small business( license)?( 1 0 0)?
cern-ohl-s-2.0 | ohl | cern ohl s( (version |v ?)?2( 0)?)?
cern-ohl-w-2.0 | ohl | cern ohl w( (version |v ?)?2( 0)?)?
cern-ohl-p-2.0 | ohl | cern ohl p( (version |v ?)?2( 0)?)?
etalab-2.0 | etalab | etalab 2 0
ogl-uk-3.0 | government | open government licen[cs]e (version |v ?)?3( 0)?
openrail-m | openrail | (creativeml |bigscience |bigcode )?openrail m
bsd-4-clause | bsd | bsd (4|four) clause
bsd-3-clause | bsd | bsd (3|three) clause
bsd-2-clause | bsd | bsd (2|two) clause
bsd-1-clause | bsd | bsd (1|one) clause
bsd-3-clause | bsd | new bsd( licen[cs]ed?)?
bsd-3-clause | bsd | revised bsd( licen[cs]ed?)?
bsd-4-clause | bsd | original bsd licen[cs]e
bsd-3-clause-clear | clear | (bsd 3 clause clear|clear bsd)( licen[cs]e)?
bsd-2-clause-patent | patent | bsd (2 clause )?(plus )?patent( licen[cs]e)?
cc-by-nc-nd-2.0 | nd | cc by nc nd 2 0
cc-by-nc-sa-2.0 | nc | cc by nc sa 2 0
cc-by-nc-2.0 | nc | cc by nc 2 0
cc-by-nd-2.0 | nd | cc by nd 2 0
cc-by-sa-2.0 | sa | cc by sa 2 0
cc-by-2.0 | cc | cc by 2 0
cc-by-nc-sa-2.5 | nc | cc by nc sa 2 5
cc-by-sa-2.5 | sa | cc by sa 2 5
cc-by-2.5 | cc | cc by 2 5
cc-by-nc-nd-4.0 | creativecommons | creativecommons org licenses by nc nd 4 0
cc-by-nc-sa-4.0 | creativecommons | creativecommons org licenses by nc sa 4 0
cc-by-3.0 | creativecommons | creativecommons org licenses by 3 0
cc-by-sa-3.0 | creativecommons | creativecommons org licenses by sa 3 0
cc-by-nc-3.0 | creativecommons | creativecommons org licenses by nc 3 0
cc-by-nc-sa-3.0 | creativecommons | creativecommons org licenses by nc sa 3 0
cc-by-nc-nd-3.0 | creativecommons | creativecommons org licenses by nc nd 3 0
cc-by-nd-3.0 | creativecommons | creativecommons org licenses by nd 3 0
cc-by-4.0 | commons | creative commons attribution 4 0 international( public)? licen[cs]e
gpl-2.0 | gnu | gnu org licenses (old licenses )?gpl 2 0
gpl-3.0 | gnu | gnu org licenses gpl 3 0
lgpl-2.1 | gnu | gnu org licenses (old licenses )?lgpl 2 1
lgpl-3.0 | gnu | gnu org licenses lgpl 3 0
agpl-3.0 | gnu | gnu org licenses agpl 3 0
mpl-2.0 | mozilla | mozilla org (en us )?mpl 2 0
bsl-1.0 | boost | boost org license 1 0
lgpl-2.1-or-later | lesser | under the terms of the gnu lesser general public license as published by( [^ ]+){1,8} version 2 1
lgpl-3.0-or-later | lesser | under the terms of the gnu lesser general public license as published by( [^ ]+){1,8} version 3
lgpl-2.0-or-later | library | under the terms of the gnu library general public license as published by( [^ ]+){1,8} version 2
agpl-3.0-or-later | affero | under the terms of the gnu affero general public license as published by( [^ ]+){1,8} version 3
bsl-1.0 | organization | permission is hereby granted free of charge to any person or organization obtaining a copy
isc | permission | permission to use copy modify and distribute this software for any purpose with or without fee
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display
bsd-3-clause | endorse | the names? of( [^ ]+){1,12} may not be used to endorse or promote products derived from this software
zlib | altered | altered source versions must be plainly marked as such
postgresql | agreement | for any purpose without fee and without a written agreement is hereby granted
ncsa | deal | to deal with the software without restriction
json | evil | the software shall be used for good not evil
beerware | beer | you can buy me a beer
unlicense | compile | anyone is free to copy modify publish use compile sell or distribute this software
unlicense | unlicense | unlicense org
cc0-1.0 | waived | has waived all copyright and related or neighbou?ring rights
wtfpl | fuck | you just do what the fuck you want to
ofl-1.1 | fonts | the ofl allows the licensed fonts to be used studied modified and redistributed freely
openssl | openssl | this product includes software developed by the openssl project
python-2.0 | psf | psf is making python( [^ ]+){0,4} available to licensee on an as is basis
ijg | jpeg | this software is based in part on the work of the independent jpeg group
fsfap | copying | copying and distribution of this file with or without modification are permitted in any medium without royalty
apache-2.0 | apache | this product includes software developed (at|by) the apache software foundation
"""

# Names without a version.
NAMED = r"""
agpl | affero | (gnu )?affero general public license
agpl | agpl | agpl
lgpl | lesser | (gnu )?lesser general public license
lgpl | library | (gnu )?library general public license
lgpl | lgpl | lgpl
gpl | gnu | gnu general public license
gpl | gnu | gnu gpl
gpl | gpl | gpl
gfdl | documentation | (gnu )?free documentation license
gfdl | gfdl | gfdl
apache | apache | apache (software )?license
mpl | mozilla | mozilla public license
epl | eclipse | eclipse public license
cddl | distribution | common development and distribution license
cddl | cddl | cddl
eupl | european | european union public licen[cs]e
eupl | eupl | eupl
cecill | cecill | cecill
artistic | artistic | artistic license
bsl-1.0 | boost | boost software license
busl | business | business source license
sspl | server | server side public license
elastic | elastic | elastic license
osl | open | open software license
afl | academic | academic free license
ofl | font | (sil )?open font license
odbl | database | open database license
odbl | odbl | odbl
psf | python | python software foundation license
php | php | php license
zpl | zope | zope public license
cpl | common | common public license
apsl | apple | apple public source license
lppl | latex | latex project public license
bsd | bsd | bsd (style )?licen[cs]ed?
mit | mit | (the )?mit licen[cs]ed?
mit | expat | expat license
isc | isc | isc license
zlib | zlib | zlib (libpng )?license
unlicense | unlicense | unlicense
wtfpl | wtfpl | wtfpl
beerware | beerware | beerware
curl | curl | curl license
openssl | openssl | openssl license
vim | vim | vim license
ruby | ruby | ruby license
x11 | x11 | x11 license
ncsa | illinois | university of illinois ncsa open source license
upl | universal | universal permissive license
postgresql | postgresql | postgresql license
cc-by-nc-nd | nd | cc by nc nd
cc-by-nc-sa | nc | cc by nc sa
cc-by-nc | nc | cc by nc
cc-by-nd | nd | cc by nd
cc-by-sa | sa | cc by sa
cc-by-nc-nd | commons | creative commons attribution non ?commercial no ?deriv(ative)?s?
cc-by-nc-sa | commons | creative commons attribution non ?commercial share ?alike
cc-by-nc | commons | creative commons attribution non ?commercial
cc-by-nd | commons | creative commons attribution no ?deriv(ative)?s?
cc-by-sa | commons | creative commons attribution share ?alike
cc-by | commons | creative commons attribution
apache | apache | apache licen[cs]ed
apache | asl | (the )?asl licen[cs]e
mpl | mpl | mpl licen[cs]ed?
epl | epl | epl licen[cs]ed?
mit | mit | licen[cs]ed? (under )?(the )?mit
mit | mit | mit x11( licen[cs]e)?
isc | isc | licen[cs]ed? (under )?(the )?isc
isc | isc | isc licen[cs]ed
bsd | bsd | licen[cs]ed? (under )?(the )?bsd
zlib | zlib | licen[cs]ed? (under )?(the )?zlib
artistic | artistic | licen[cs]ed? (under )?(the )?artistic
sspl | sspl | sspl
busl | busl | busl
ofl | ofl | (sil )?ofl
lppl | lppl | lppl
psf | psf | psf license
json | json | json license
libpng | libpng | libpng license
freetype | freetype | freetype (project )?license
imagemagick | imagemagick | imagemagick license
icu | icu | icu license
unicode | unicode | unicode (license agreement|terms of use)
intel | intel | intel open source license
w3c | w3c | w3c software( notice and)? license
sleepycat | sleepycat | sleepycat license
tcl | tcl | tcl( tk)? license
hpnd | historical | historical permission notice and disclaimer
naist | naist | naist license
ogl | government | open government licen[cs]e
cern-ohl | cern | cern open hardware licen[cs]e
llama | llama | llama( [0-9]){0,2} community license( agreement)?
openrail | openrail | openrail
commons-clause | clause | commons clause
"""

# Wording that points to a kind of licence.
HINTS = r"""
creative-commons | commons | creative commons( licen[cs]ed?)?
creative-commons | creativecommons | creativecommons org
public-domain | domain | (in|into|to) the public domain
public-domain | domain | public domain (work|dedication|mark)
proprietary | proprietary | proprietary (and confidential|licen[cs]e|software)
proprietary | eula | eula
proprietary | agreement | end user licen[cs]e agreement
proprietary | unauthorized | unauthorized (copying|reproduction|distribution|use)( [^ ]+){0,6} prohibited
proprietary | reproduced | (may|must) not be reproduced
copyright | copyright | copyright( c)? (19|20)[0-9][0-9]
open-source | source | open source licen[cs]ed?
licensed | licensed | (is|are) licensed under
licensed | licensed | dual licensed
licensed | terms | under the terms of (the|this) licen[cs]e
"""

# Phrases that count wherever their words stand; nothing suppresses them.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
