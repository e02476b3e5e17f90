"""Signatures of software, content and data licences.

A line holds a licence, how sure a match is (in percent), a phrase that a text must contain
for the signature to be tried, and the signature: a regular expression over lower-cased words
with one blank between them (``Apache License, Version 2.0`` reads ``apache license version 2 0``).
The columns are parted by two or more blanks.  An earlier line outranks a later one.
"""

#: Sentences that only the licence's own text or its usual notice holds.
NOTICES = r"""
agpl-3.0-or-later  100  gnu affero general public license  terms of the gnu affero general public license as published by the free software foundation (?:either )?version 3 (?:of the license )?or (?:at your option )?any later version
agpl-3.0           100  gnu affero general public license  gnu affero general public license version 3 19 november 2007
lgpl-2.1-or-later  100  gnu lesser general public license  terms of the gnu lesser general public license as published by the free software foundation (?:either )?version 2 1 (?:of the license )?or (?:at your option )?any later version
lgpl-3.0-or-later  100  gnu lesser general public license  terms of the gnu lesser general public license as published by the free software foundation (?:either )?version 3 (?:of the license )?or (?:at your option )?any later version
lgpl-2.0-or-later  100  gnu library general public license  terms of the gnu library general public license as published by the free software foundation (?:either )?version 2 (?:of the license )?or (?:at your option )?any later version
gpl-3.0-or-later   100  gnu general public license         terms of the gnu general public license as published by the free software foundation (?:either )?version 3 (?:of the license )?or (?:at your option )?any later version
gpl-2.0-or-later   100  gnu general public license         terms of the gnu general public license as published by the free software foundation (?:either )?version 2 (?:of the license )?or (?:at your option )?any later version
gpl-1.0-or-later   100  gnu general public license         terms of the gnu general public license as published by the free software foundation (?:either )?version 1 (?:of the license )?or (?:at your option )?any later version
gpl-2.0            100  gnu general public license         terms of the gnu general public license version 2 (?:only )?as published by the free software foundation
gpl-3.0            100  gnu general public license         gnu general public license version 3 29 june 2007
gpl-2.0            100  gnu general public license         gnu general public license version 2 june 1991
gfdl-1.3           100  gnu free documentation license     terms of the gnu free documentation license version 1 3 or any later version
gfdl-1.2           100  gnu free documentation license     terms of the gnu free documentation license version 1 2 or any later version
apache-2.0         100  apache license                     licensed under the apache license version 2 0 the license you may not use (?:this|these) files? except in compliance with the license
apache-2.0         100  apache license                     apache license version 2 0 january 2004
apache-1.1         100  apache software foundation         this product includes software developed by the apache software foundation
mit-0              100  permission is hereby granted       permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided
mit                100  permission is hereby granted       permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit                100  the above copyright notice         the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
bsl-1.0            100  permission is hereby granted       permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
unicode-dfs-2016   100  permission is hereby granted       permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
ofl-1.1            100  permission is hereby granted       permission is hereby granted free of charge to any person obtaining a copy of the font software
ofl-1.1            100  sil open font license              this font software is licensed under the sil open font license version 1 1
isc                100  permission to use copy modify      permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
0bsd               100  permission to use copy modify      permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
hpnd               100  permission to use copy modify      permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
postgresql         100  permission to use copy modify      permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
bsd-4-clause       100  all advertising materials          all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-3-clause       100  endorse or promote products        neither the names? of .{3,120} may be used to endorse or promote products derived from this software without specific prior written permission
bsd-2-clause       100  redistribution and use in source   redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
zlib               100  express or implied warranty        this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software
zlib               100  altered source versions            altered source versions must be plainly marked as such and must not be misrepresented as being the original software
mpl-2.0            100  mozilla public license             this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1            100  mozilla public license             the contents of this file are subject to the mozilla public license version 1 1
mpl-1.0            100  mozilla public license             the contents of this file are subject to the mozilla public license version 1 0
npl-1.1            100  netscape public license            the contents of this file are subject to the netscape public license version 1 1
cddl-1.0           100  common development and             the contents of this file are subject to the terms of the common development and distribution license
cpl-1.0            100  common public license              the accompanying program is provided under the terms of this common public license
epl-2.0            100  eclipse public license             (?:made available|provided) under the terms of the eclipse public license v?(?:ersion )? ?2 0
epl-1.0            100  eclipse public license             (?:made available|provided) under the terms of (?:this|the) eclipse public license(?: v?(?:ersion )? ?1 0)?
unlicense          100  unencumbered software              this is free and unencumbered software released into the public domain
wtfpl              100  what the fuck you want to          do what the fuck you want to public license
beerware           100  you can buy me a beer              you can buy me a beer in return
ms-pl              100  this license governs use           this license governs use of the accompanying software if you use the software you accept this license
python-2.0         100  python software foundation         this license agreement is between the python software foundation psf and the individual or organization licensee
openssl            100  openssl toolkit                    this product includes software developed by the openssl project for use in the openssl toolkit
cc0-1.0            100  copyright and related              to the extent possible under law .{3,120} has waived all copyright and related or neighboring rights
cc0-1.0            100  dedicated the work to the          has dedicated the work to the public domain by waiving all of (?:his|her|their|his or her) rights
cc-by-4.0          100  creative commons                   creative commons attribution 4 0 international public license
cc-by-sa-4.0       100  creative commons                   creative commons attribution sharealike 4 0 international public license
cc-by-nc-4.0       100  creative commons                   creative commons attribution noncommercial 4 0 international public license
cc-by-nd-4.0       100  creative commons                   creative commons attribution noderivatives 4 0 international public license
cc-by-nc-sa-4.0    100  creative commons                   creative commons attribution noncommercial sharealike 4 0 international public license
cc-by-nc-nd-4.0    100  creative commons                   creative commons attribution noncommercial noderivatives 4 0 international public license
odbl-1.0           100  open database license              made available under the open database license
odc-by-1.0         100  open data commons                  made available under the open data commons attribution license
pddl-1.0           100  public domain dedication and       made available under the public domain dedication and license
all-rights-reserved  90  no part of this                   no part of this (?:publication|book|work|document|website|material) may be (?:reproduced|copied|distributed|transmitted)
proprietary        90   confidential and proprietary       (?:is|are|contains?) (?:the )?confidential and proprietary (?:information|property|material)
proprietary        90   unauthorized copying of            unauthorized copying of this file via any medium is strictly prohibited
"""

#: Addresses of licence texts.
ADDRESSES = r"""
apache-2.0        100  apache org licenses          (?:www )?apache org licenses license 2 0(?: txt| html)?
agpl-3.0          100  gnu org licenses             gnu org licenses agpl(?: 3 0)?(?: en)?(?: txt| html)?
lgpl-2.1          100  gnu org licenses             gnu org licenses old licenses lgpl 2 1(?: en)?(?: txt| html)?
lgpl-3.0          100  gnu org licenses             gnu org licenses lgpl(?: 3 0)?(?: en)?(?: txt| html)?
gpl-2.0           100  gnu org licenses             gnu org licenses old licenses gpl 2 0(?: en)?(?: txt| html)?
gpl-3.0           100  gnu org licenses             gnu org licenses gpl(?: 3 0)?(?: en)?(?: txt| html)?
gfdl              100  gnu org licenses             gnu org licenses fdl(?: 1 \d)?(?: txt| html)?
mit               100  opensource org licenses      opensource org licenses mit(?: license)?(?: php| html)?
bsd-2-clause      100  opensource org licenses      opensource org licenses bsd 2 clause
bsd-3-clause      100  opensource org licenses      opensource org licenses bsd (?:3 clause|license)(?: php)?
isc               100  opensource org licenses      opensource org licenses isc(?: license)?(?: txt)?
mpl-2.0           100  mozilla org                  mozilla org (?:en us )?mpl 2 0
mpl-1.1           100  mozilla org                  mozilla org mpl mpl 1 1(?: html| txt)?
epl-2.0           100  eclipse org legal            eclipse org legal epl 2 0(?: html)?
epl-1.0           100  eclipse org legal            eclipse org legal epl v10(?: html)?
bsl-1.0           100  boost org                    boost org license 1 0(?: txt)?
unlicense         100  unlicense org                (?:www )?unlicense org
ofl-1.1           100  scripts sil org              scripts sil org ofl
cc0-1.0           100  creativecommons org          creativecommons org publicdomain zero 1 0
cc-pdm-1.0        100  creativecommons org          creativecommons org publicdomain mark 1 0
cc-by-nc-nd-4.0   100  creativecommons org          creativecommons org licenses by nc nd 4 0
cc-by-nc-nd-3.0   100  creativecommons org          creativecommons org licenses by nc nd 3 0
cc-by-nc-sa-4.0   100  creativecommons org          creativecommons org licenses by nc sa 4 0
cc-by-nc-sa-3.0   100  creativecommons org          creativecommons org licenses by nc sa 3 0
cc-by-nc-4.0      100  creativecommons org          creativecommons org licenses by nc 4 0
cc-by-nc-3.0      100  creativecommons org          creativecommons org licenses by nc 3 0
cc-by-nd-4.0      100  creativecommons org          creativecommons org licenses by nd 4 0
cc-by-sa-4.0      100  creativecommons org          creativecommons org licenses by sa 4 0
cc-by-sa-3.0      100  creativecommons org          creativecommons org licenses by sa 3 0
cc-by-4.0         100  creativecommons org          creativecommons org licenses by 4 0
cc-by-3.0         100  creativecommons org          creativecommons org licenses by 3 0
odbl-1.0          100  opendatacommons org          opendatacommons org licenses odbl(?: 1 0)?
odc-by-1.0        100  opendatacommons org          opendatacommons org licenses by(?: 1 0)?
pddl-1.0          100  opendatacommons org          opendatacommons org licenses pddl(?: 1 0)?
"""

#: Names of licences with their version or variant.
NAMES = r"""
agpl-3.0-or-later  90  affero      (?:gnu )?affero general public license v?(?:ersion )? ?3(?: 0)? or (?:any )?later(?: version)?
agpl-3.0           90  affero      (?:gnu )?affero general public license v?(?:ersion )? ?3(?: 0)?
agpl-3.0           90  agpl        (?:gnu )?agpl ?v?(?:ersion )? ?3(?: 0)?(?: only)?
agpl-3.0           90  agplv3      agplv3
lgpl-2.1-or-later  90  lesser      (?:gnu )?lesser general public license v?(?:ersion )? ?2 1 or (?:any )?later(?: version)?
lgpl-2.1           90  lesser      (?:gnu )?lesser general public license v?(?:ersion )? ?2 1
lgpl-3.0           90  lesser      (?:gnu )?lesser general public license v?(?:ersion )? ?3(?: 0)?
lgpl-2.1           90  lgpl        (?:gnu )?lgpl ?v?(?:ersion )? ?2 1(?: only)?
lgpl-3.0           90  lgpl        (?:gnu )?lgpl ?v?(?:ersion )? ?3(?: 0)?(?: only)?
lgpl-2.1           90  lgplv2      lgplv2(?: 1)?
lgpl-3.0           90  lgplv3      lgplv3
gpl-3.0-or-later   90  general public license  (?:gnu )?general public license v?(?:ersion )? ?3(?: 0)? or (?:any )?later(?: version)?
gpl-2.0-or-later   90  general public license  (?:gnu )?general public license v?(?:ersion )? ?2(?: 0)? or (?:any )?later(?: version)?
gpl-3.0            90  general public license  (?:gnu )?general public license v?(?:ersion )? ?3(?: 0)?(?: only)?
gpl-2.0            90  general public license  (?:gnu )?general public license v?(?:ersion )? ?2(?: 0)?(?: only)?
gpl-1.0            90  general public license  (?:gnu )?general public license v?(?:ersion )? ?1(?: 0)?(?: only)?
gpl-3.0            90  gpl         (?:gnu )?gpl ?v?(?:ersion )? ?3(?: 0)?(?: only)?
gpl-2.0            90  gpl         (?:gnu )?gpl ?v?(?:ersion )? ?2(?: 0)?(?: only)?
gpl-3.0            90  gplv3       gplv3
gpl-2.0            90  gplv2       gplv2
gfdl-1.3           90  free documentation license  (?:gnu )?free documentation license v?(?:ersion )? ?1 3
gfdl-1.2           90  free documentation license  (?:gnu )?free documentation license v?(?:ersion )? ?1 2
apache-2.0         90  apache      apache (?:software )?licen[sc]e v?(?:ersion )? ?2(?: 0)?
apache-2.0         90  apache      apache v?2(?: 0)?(?: licen[sc]ed?)?
apache-1.1         90  apache      apache (?:software )?licen[sc]e v?(?:ersion )? ?1 1
apache-1.0         90  apache      apache (?:software )?licen[sc]e v?(?:ersion )? ?1 0
mit-0              90  mit no attribution  mit no attribution(?: license)?
mit                90  mit expat   mit expat(?: license)?
mit                90  expat       expat license
mit                90  licensed under  licensed under (?:the )?(?:terms of the )?mit
x11                90  x11         x11 license
bsd-4-clause       90  bsd         (?:original bsd license|bsd 4 clause|4 clause bsd)(?: license)?
bsd-3-clause       90  bsd         (?:(?:new|revised|modified) bsd|bsd 3 clause|3 clause bsd|three clause bsd)(?: license)?
bsd-2-clause       90  bsd         (?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd) license
0bsd               90  bsd         (?:zero clause bsd|bsd zero clause)(?: license)?
isc                90  isc         isc license
mpl-2.0            90  mozilla     mozilla public license v?(?:ersion )? ?2(?: 0)?
mpl-1.1            90  mozilla     mozilla public license v?(?:ersion )? ?1 1
mpl-2.0            90  mpl         mpl v?(?:ersion )? ?2(?: 0)?
epl-2.0            90  eclipse     eclipse public license v?(?:ersion )? ?2(?: 0)?
epl-1.0            90  eclipse     eclipse public license v?(?:ersion )? ?1(?: 0)?
cddl-1.1           90  common development and  common development and distribution license (?:cddl )?v?(?:ersion )? ?1 1
cddl-1.0           90  common development and  common development and distribution license(?: cddl)?(?: v?(?:ersion )? ?1 0)?
eupl-1.2           90  european union public   european union public licen[cs]e (?:eupl )?v?(?:ersion )? ?1 2
eupl-1.1           90  european union public   european union public licen[cs]e (?:eupl )?v?(?:ersion )? ?1 1
cecill-2.1         90  cecill      cecill (?:free software )?(?:license )?(?:agreement )?v?(?:ersion )? ?2 1
artistic-2.0       90  artistic    artistic license v?(?:ersion )? ?2(?: 0)?
artistic-1.0       90  artistic    artistic license(?: v?(?:ersion )? ?1 0)?
bsl-1.0            90  boost       boost software license(?: v?(?:ersion )? ?1 0)?
busl-1.1           90  business source  business source license(?: v?(?:ersion )? ?1 1)?
sspl-1.0           90  server side public  server side public license(?: v?(?:ersion )? ?1)?
elastic-2.0        90  elastic license  elastic license v?(?:ersion )? ?2(?: 0)?
ms-rl              90  microsoft   microsoft reciprocal license
ms-pl              90  microsoft   microsoft public license
ofl-1.1            90  open font license  (?:sil )?open font license(?: v?(?:ersion )? ?1 1)?
zlib               90  zlib        zlib (?:libpng )?license
python-2.0         90  python      python (?:software foundation )?license(?: v?(?:ersion )? ?2(?: 0)?)?
php-3.01           90  php         php license(?: v?(?:ersion )? ?3 0?1)?
ruby               90  ruby        ruby license
vim                90  vim         vim license
wtfpl              90  wtfpl       wtfpl(?: v?(?:ersion )? ?2)?
unlicense          90  unlicense   (?:the )?unlicense
cc0-1.0            90  cc0         cc0(?: 1 0)?(?: universal)?
cc0-1.0            90  creative    creative commons (?:zero|cc0|public domain dedication)(?: v?(?:ersion )? ?1 0)?
cc-by-nc-nd-4.0    90  cc by       cc by nc nd(?: 4 0)?
cc-by-nc-sa-4.0    90  cc by       cc by nc sa(?: 4 0)?
cc-by-nc-4.0       90  cc by       cc by nc(?: 4 0)?
cc-by-nc-3.0       90  cc by       cc by nc 3 0
cc-by-nc-2.0       90  cc by       cc by nc 2 0
cc-by-nd-4.0       90  cc by       cc by nd(?: 4 0)?
cc-by-sa-4.0       90  cc by       cc by sa(?: 4 0)?
cc-by-sa-3.0       90  cc by       cc by sa 3 0
cc-by-4.0          90  cc by       cc by(?: 4 0)?
cc-by-3.0          90  cc by       cc by 3 0
cc-by-nc-nd        90  creative commons  creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?
cc-by-nc-sa        90  creative commons  creative commons attribution non ?commercial share ?alike
cc-by-nc           90  creative commons  creative commons attribution non ?commercial
cc-by-nd           90  creative commons  creative commons attribution no ?deriv(?:ative)?s?(?: works)?
cc-by-sa           90  creative commons  creative commons attribution share ?alike
cc-by              90  creative commons  creative commons attribution
odbl-1.0           90  database license  open (?:data commons open )?database license(?: odbl)?(?: v?(?:ersion )? ?1 0)?
cdla-permissive-2.0  90  community data license  community data license agreement permissive(?: v?(?:ersion )? ?2 0)?
openrail           90  openrail    (?:creativeml |bigscience |bigcode )?openrail ?(?:m|\+\+|\+\+ m)?(?: license)?
llama-community    90  community license  llama \d(?: \d)? community license(?: agreement)?
"""

#: Names without a version, and phrases that only hint at a licence.
MENTIONS = r"""
agpl               70  affero              affero general public license
lgpl               70  lesser              lesser general public license
lgpl               70  library general     library general public license
gfdl               70  free documentation  free documentation license
bsd                70  bsd                 bsd(?: style)? licen[sc]ed?
mpl                70  mozilla             mozilla public license
epl                70  eclipse             eclipse public license
creative-commons   70  creative commons    creative commons licen[sc]e
public-domain      70  public domain       (?:in|into|to) the public domain
proprietary        60  end user licen      end user licen[sc]e agreement
all-rights-reserved  60  all rights reserved  all rights reserved
unknown-license    40  see the license     see the license(?: file)? for (?:details|more information|the specific language)
unknown-license    40  licensed under      (?:dual |re)?licensed under (?:the )?(?:terms of )?(?:the |an? )?(?:following |same |open source )?licen[sc]e
"""

#: The three plain names that count wherever they stand, also inside a longer signature.
PLAIN_NAMES = r"""
mit     50  mit license             mit license
apache  50  apache license          apache license
gpl     50  general public license  general public license
"""
