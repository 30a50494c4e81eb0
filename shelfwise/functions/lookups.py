"""Fixed lookup data: MIME types per media group and ISO 639-1 language names."""

from __future__ import annotations

# MIME types of each media group, as the catalog service classifies materials.
# Listed in the service's own order; a few types are listed twice within their
# group, and no type belongs to two groups.  Lookup is exact and case-sensitive.
MIME_GROUPS: dict[str, list[str]] = {
    "video": [
        "video/animaflex",
        "video/x-ms-asf",
        "video/x-ms-asf-plugin",
        "video/avi",
        "video/msvideo",
        "video/x-msvideo",
        "video/avs-video",
        "video/dl",
        "video/x-dl",
        "video/x-dv",
        "video/fli",
        "video/x-fli",
        "video/x-atomic3d-feature",
        "video/gl",
        "video/x-gl",
        "video/x-isvideo",
        "video/mpeg",
        "video/x-motion-jpeg",
        "video/quicktime",
        "video/x-sgi-movie",
        "video/mpeg",
        "video/x-mpeq2a",
        "video/mpeg",
        "video/x-mpeg",
        "video/x-sgi-movie",
        "video/x-qtc",
        "video/vnd.rn-realvideo",
        "video/x-scm",
        "video/vdo",
        "video/vivo",
        "video/vnd.vivo",
        "video/vosaic",
        "video/x-amt-demorun",
        "video/x-amt-showrun",
        "video/mp4",
        "video/x-m4v",
        "video/rm",
        "video/divx",
        "video/mov",
    ],
    "audio": [
        "audio/aiff",
        "audio/x-aiff",
        "audio/basic",
        "audio/x-au",
        "audio/make",
        "audio/x-gsm",
        "audio/it",
        "audio/x-jam",
        "audio/nspaudio",
        "audio/x-nspaudio",
        "audio/x-liveaudio",
        "audio/mpeg",
        "audio/x-mpequrl",
        "audio/mid",
        "audio/midi",
        "audio/x-mid",
        "audio/x-midi",
        "audio/x-vnd.audioexplosion.mjuicemediafile",
        "audio/mod",
        "audio/x-mod",
        "audio/x-mpeg",
        "audio/mpeg3",
        "audio/x-mpeg-3",
        "audio/make.my.funk",
        "audio/x-realaudio",
        "audio/x-pn-realaudio",
        "audio/x-pn-realaudio-plugin",
        "audio/s3m",
        "audio/x-psid",
        "audio/tsp-audio",
        "audio/tsplayer",
        "audio/voc",
        "audio/x-voc",
        "audio/voxware",
        "audio/x-twinvq-plugin",
        "audio/x-twinvq",
        "audio/wav",
        "audio/x-wav",
        "audio/xm",
        "audio/x-mp3",
    ],
    "image": [
        "image/x-jg",
        "image/bmp",
        "image/x-widows-bmp",
        "image/vnd.dwg",
        "image/x-dwg",
        "image/fif",
        "image/florian",
        "image/x-dwg",
        "image/vnd.dwg",
        "image/vnd.fpx",
        "image/vnd.net-fpx",
        "image/g3fax",
        "image/gif",
        "image/x-icon",
        "image/ief",
        "image/jpeg",
        "image/pjpeg",
        "image/x-jps",
        "image/jutvision",
        "image/vasa",
        "image/naplps",
        "image/x-niff",
        "image/pict",
        "image/x-pict",
        "image/x-pcx",
        "image/x-quicktime",
        "image/x-portable-pixmap",
        "image/x-portable-bitmap",
        "image/x-portable-graymap",
        "image/x-portable-anymap",
        "image/x-xpixmap",
        "image/x-xbitmap",
        "image/x-xbm",
        "image/xbm",
        "image/png",
        "image/cmu-raster",
        "image/x-cmu-raster",
        "image/vnd.rn-realflash",
        "image/x-rgb",
        "image/vnd.rn-realpix",
        "image/tiff",
        "image/x-tiff",
        "image/vnd.wap.wbmp",
        "image/vnd.xiff",
        "image/xpm",
        "image/x-xwd",
        "image/x-xwindowdump",
    ],
    "text": [
        "text/vnd.abc",
        "text/html",
        "text/x-audiosoft-intra",
        "text/x-asm",
        "text/asp",
        "text/plain",
        "text/x-c",
        "text/css",
        "text/x-setext",
        "text/x-fortran",
        "text/vnd.fmi.flexstor",
        "text/x-h",
        "text/x-component",
        "text/webviewhtml",
        "text/x-java-source",
        "text/javascript",
        "text/ecmascript",
        "text/x-script",
        "text/x-script.rexx",
        "text/x-script.csh",
        "text/x-script.elisp",
        "text/x-script.perl",
        "text/x-script.perl-module",
        "text/x-script.ksh",
        "text/x-script.lisp",
        "text/x-script.phyton",
        "text/x-script.guile",
        "text/x-script.scheme",
        "text/x-script.tcl",
        "text/x-script.tcsh",
        "text/x-script.sh",
        "text/x-script.zsh",
        "application/x-shar",
        "application/x-sh",
        "application/x-bsh",
        "text/scriplet",
        "application/x-wais-source",
        "text/x-server-parsed-html",
        "text/x-speech",
        "text/tab-separated-values",
        "application/x-pkcs7-certificates",
        "text/x-uil",
        "text/uri-list",
        "text/x-la-asf",
        "text/x-m",
        "text/mcf",
        "text/x-pascal",
        "text/pascal",
        "text/richtext",
        "text/vnd.rn-realtext",
        "text/x-uuencode",
        "text/x-vcalendar",
        "text/vnd.wap.wml",
        "application/vnd.wap.wmlc",
        "text/vnd.wap.wmlscript",
        "application/vnd.wap.wmlscriptc",
        "text/sgml",
        "text/x-sgml",
        "text/richtext",
        "application/x-rtf",
        "application/rtf",
        "application/pdf",
        "application/msword",
        "application/vnd.openxmlformats-officedocument.presentationml.presentation",
        "application/vnd.openxmlformats-officedocument.wordprocessingml.document",
        "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet",
        "application/vnd.oasis.opendocument.text",
        "application/vnd.oasis.opendocument.presentation",
        "application/vnd.oasis.opendocument.spreadsheet",
        "application/excel",
        "application/x-excel",
        "application/x-msexcel",
        "application/vnd.ms-excel",
        "text/xml",
        "application/xml",
    ],
}

# English names of the ISO 639-1 two-letter language codes, in code order.
LANGUAGE_NAMES: dict[str, str] = {
    "aa": "Afar", "ab": "Abkhaz", "ae": "Avestan", "af": "Afrikaans", "ak": "Akan",
    "am": "Amharic", "an": "Aragonese", "ar": "Arabic", "as": "Assamese", "av": "Avaric",
    "ay": "Aymara", "az": "Azerbaijani", "ba": "Bashkir", "be": "Belarusian", "bg": "Bulgarian",
    "bh": "Bihari", "bi": "Bislama", "bm": "Bambara", "bn": "Bengali", "bo": "Tibetan",
    "br": "Breton", "bs": "Bosnian", "ca": "Catalan", "ce": "Chechen", "ch": "Chamorro",
    "co": "Corsican", "cr": "Cree", "cs": "Czech", "cu": "Old Church Slavonic", "cv": "Chuvash",
    "cy": "Welsh", "da": "Danish", "de": "German", "dv": "Divehi", "dz": "Dzongkha",
    "ee": "Ewe", "el": "Greek", "en": "English", "eo": "Esperanto", "es": "Spanish",
    "et": "Estonian", "eu": "Basque", "fa": "Persian", "ff": "Fula", "fi": "Finnish",
    "fj": "Fijian", "fo": "Faroese", "fr": "French", "fy": "Western Frisian", "ga": "Irish",
    "gd": "Scottish Gaelic", "gl": "Galician", "gn": "Guaraní", "gu": "Gujarati", "gv": "Manx",
    "ha": "Hausa", "he": "Hebrew", "hi": "Hindi", "ho": "Hiri Motu", "hr": "Croatian",
    "ht": "Haitian", "hu": "Hungarian", "hy": "Armenian", "hz": "Herero", "ia": "Interlingua",
    "id": "Indonesian", "ie": "Interlingue", "ig": "Igbo", "ii": "Nuosu", "ik": "Inupiaq",
    "io": "Ido", "is": "Icelandic", "it": "Italian", "iu": "Inuktitut", "ja": "Japanese",
    "jv": "Javanese", "ka": "Georgian", "kg": "Kongo", "ki": "Kikuyu", "kj": "Kwanyama",
    "kk": "Kazakh", "kl": "Kalaallisut", "km": "Khmer", "kn": "Kannada", "ko": "Korean",
    "kr": "Kanuri", "ks": "Kashmiri", "ku": "Kurdish", "kv": "Komi", "kw": "Cornish",
    "ky": "Kyrgyz", "la": "Latin", "lb": "Luxembourgish", "lg": "Ganda", "li": "Limburgish",
    "ln": "Lingala", "lo": "Lao", "lt": "Lithuanian", "lu": "Luba-Katanga", "lv": "Latvian",
    "mg": "Malagasy", "mh": "Marshallese", "mi": "Māori", "mk": "Macedonian", "ml": "Malayalam",
    "mn": "Mongolian", "mr": "Marathi", "ms": "Malay", "mt": "Maltese", "my": "Burmese",
    "na": "Nauru", "nb": "Norwegian Bokmål", "nd": "Northern Ndebele", "ne": "Nepali", "ng": "Ndonga",
    "nl": "Dutch", "nn": "Norwegian Nynorsk", "no": "Norwegian", "nr": "Southern Ndebele", "nv": "Navajo",
    "ny": "Chichewa", "oc": "Occitan", "oj": "Ojibwe", "om": "Oromo", "or": "Oriya",
    "os": "Ossetian", "pa": "Panjabi", "pi": "Pāli", "pl": "Polish", "ps": "Pashto",
    "pt": "Portuguese", "qu": "Quechua", "rm": "Romansh", "rn": "Kirundi", "ro": "Romanian",
    "ru": "Russian", "rw": "Kinyarwanda", "sa": "Sanskrit", "sc": "Sardinian", "sd": "Sindhi",
    "se": "Northern Sami", "sg": "Sango", "si": "Sinhala", "sk": "Slovak", "sl": "Slovenian",
    "sm": "Samoan", "sn": "Shona", "so": "Somali", "sq": "Albanian", "sr": "Serbian",
    "ss": "Swati", "st": "Southern Sotho", "su": "Sundanese", "sv": "Swedish", "sw": "Swahili",
    "ta": "Tamil", "te": "Telugu", "tg": "Tajik", "th": "Thai", "ti": "Tigrinya",
    "tk": "Turkmen", "tl": "Tagalog", "tn": "Tswana", "to": "Tonga", "tr": "Turkish",
    "ts": "Tsonga", "tt": "Tatar", "tw": "Twi", "ty": "Tahitian", "ug": "Uyghur",
    "uk": "Ukrainian", "ur": "Urdu", "uz": "Uzbek", "ve": "Venda", "vi": "Vietnamese",
    "vo": "Volapük", "wa": "Walloon", "wo": "Wolof", "xh": "Xhosa", "yi": "Yiddish",
    "yo": "Yoruba", "za": "Zhuang", "zh": "Chinese", "zu": "Zulu",
}
