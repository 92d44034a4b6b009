"""Fixed vocabularies used to resolve places and registry schemes.

These are the lookup values that decide published codes and names.  They are
small, bounded tables; the resolution jobs broadcast them.
"""

from __future__ import annotations

# Nationality demonyms (lower case) and the ISO 3166-1 alpha-2 code they denote.
DEMONYMS = {
    "afghan": "AF", "albanian": "AL", "algerian": "DZ", "american": "US", "andorran": "AD",
    "angolan": "AO", "argentine": "AR", "argentinian": "AR", "armenian": "AM", "australian": "AU",
    "austrian": "AT", "azerbaijani": "AZ", "bahamian": "BS", "bahraini": "BH", "bangladeshi": "BD",
    "barbadian": "BB", "belarusian": "BY", "belgian": "BE", "belizean": "BZ", "beninese": "BJ",
    "bermudian": "BM", "bhutanese": "BT", "bolivian": "BO", "bosnian": "BA", "brazilian": "BR",
    "british": "GB", "bruneian": "BN", "bulgarian": "BG", "burmese": "MM", "burundian": "BI",
    "cambodian": "KH", "cameroonian": "CM", "canadian": "CA", "cape verdean": "CV", "chadian": "TD",
    "chilean": "CL", "chinese": "CN", "colombian": "CO", "congolese": "CG", "costa rican": "CR",
    "croatian": "HR", "cuban": "CU", "cypriot": "CY", "czech": "CZ", "danish": "DK",
    "djiboutian": "DJ", "dominican": "DO", "dutch": "NL", "ecuadorian": "EC", "egyptian": "EG",
    "emirati": "AE", "english": "GB", "eritrean": "ER", "estonian": "EE", "ethiopian": "ET",
    "fijian": "FJ", "filipino": "PH", "finnish": "FI", "french": "FR", "gabonese": "GA",
    "gambian": "GM", "georgian": "GE", "german": "DE", "ghanaian": "GH", "greek": "GR",
    "grenadian": "GD", "guatemalan": "GT", "guinean": "GN", "guyanese": "GY", "haitian": "HT",
    "honduran": "HN", "hungarian": "HU", "icelandic": "IS", "indian": "IN", "indonesian": "ID",
    "iranian": "IR", "iraqi": "IQ", "irish": "IE", "israeli": "IL", "italian": "IT",
    "ivorian": "CI", "jamaican": "JM", "japanese": "JP", "jordanian": "JO", "kazakh": "KZ",
    "kenyan": "KE", "korean": "KR", "south korean": "KR", "north korean": "KP", "kuwaiti": "KW",
    "kyrgyz": "KG", "laotian": "LA", "latvian": "LV", "lebanese": "LB", "liberian": "LR",
    "libyan": "LY", "liechtensteiner": "LI", "lithuanian": "LT", "luxembourgish": "LU",
    "macedonian": "MK", "malagasy": "MG", "malawian": "MW", "malaysian": "MY", "maldivian": "MV",
    "malian": "ML", "maltese": "MT", "mauritanian": "MR", "mauritian": "MU", "mexican": "MX",
    "moldovan": "MD", "monacan": "MC", "mongolian": "MN", "montenegrin": "ME", "moroccan": "MA",
    "mozambican": "MZ", "namibian": "NA", "nepalese": "NP", "new zealander": "NZ",
    "nicaraguan": "NI", "nigerian": "NG", "nigerien": "NE", "norwegian": "NO", "omani": "OM",
    "pakistani": "PK", "panamanian": "PA", "paraguayan": "PY", "peruvian": "PE", "polish": "PL",
    "portuguese": "PT", "qatari": "QA", "romanian": "RO", "russian": "RU", "rwandan": "RW",
    "salvadoran": "SV", "saudi": "SA", "saudi arabian": "SA", "scottish": "GB", "senegalese": "SN",
    "serbian": "RS", "sierra leonean": "SL", "singaporean": "SG", "slovak": "SK",
    "slovenian": "SI", "somali": "SO", "south african": "ZA", "spanish": "ES", "sri lankan": "LK",
    "sudanese": "SD", "surinamese": "SR", "swedish": "SE", "swiss": "CH", "syrian": "SY",
    "taiwanese": "TW", "tajik": "TJ", "tanzanian": "TZ", "thai": "TH", "togolese": "TG",
    "trinidadian": "TT", "tunisian": "TN", "turkish": "TR", "turkmen": "TM", "ugandan": "UG",
    "ukrainian": "UA", "uruguayan": "UY", "uzbek": "UZ", "venezuelan": "VE", "vietnamese": "VN",
    "welsh": "GB", "yemeni": "YE", "zambian": "ZM", "zimbabwean": "ZW",
}

# Everyday country words (lower case) that are neither codes nor ISO names.
COUNTRY_ALIASES = {
    "uk": "GB", "usa": "US", "uae": "AE", "england": "GB", "scotland": "GB", "wales": "GB",
    "northern ireland": "GB", "great britain": "GB",
}

# Register jurisdiction code -> (identifier scheme, scheme name).
REGISTRY_SCHEMES = {
    "gb": ("GB-COH", "Companies House"),
    "ie": ("IE-CRO", "Companies Registration Office"),
    "fr": ("FR-RCS", "Registre du Commerce et des Societes"),
    "de": ("DE-CR", "Handelsregister"),
    "nl": ("NL-KVK", "Kamer van Koophandel"),
    "be": ("BE-BCE_KBO", "Banque-Carrefour des Entreprises"),
    "dk": ("DK-CVR", "Det Centrale Virksomhedsregister"),
    "se": ("SE-BLV", "Bolagsverket"),
    "no": ("NO-BRC", "Bronnoysundregistrene"),
    "fi": ("FI-PRO", "Patentti- ja Rekisterihallitus"),
    "it": ("IT-RI", "Registro Imprese"),
    "es": ("ES-RMC", "Registro Mercantil Central"),
    "pt": ("PT-RCBE", "Registo Central do Beneficiario Efetivo"),
    "at": ("AT-FB", "Firmenbuch"),
    "ch": ("CH-FDJP", "Eidgenossisches Amt fur das Handelsregister"),
    "pl": ("PL-KRS", "Krajowy Rejestr Sadowy"),
    "cz": ("CZ-ICO", "Registr ekonomickych subjektu"),
    "sk": ("SK-ORSR", "Obchodny Register Slovenskej Republiky"),
    "hu": ("HU-AFA", "Cegjegyzekszam"),
    "ro": ("RO-CUI", "Registrul Comertului"),
    "bg": ("BG-EIK", "BULSTAT Register"),
    "hr": ("HR-MBS", "Sudski Registar"),
    "si": ("SI-PRS", "Poslovni Register Slovenije"),
    "ee": ("EE-RIK", "Ariregistri Keskus"),
    "lv": ("LV-RE", "Latvijas Republikas Uznemumu Registrs"),
    "lt": ("LT-RC", "Registru Centras"),
    "cy": ("CY-DRCOR", "Department of Registrar of Companies"),
    "mt": ("MT-MBR", "Malta Business Registry"),
    "lu": ("LU-RCS", "Registre de Commerce et des Societes"),
    "li": ("LI-OFCRR", "Amt fur Justiz"),
    "is": ("IS-RSK", "Rikisskattstjori"),
    "us": ("US-EIN", "Employer Identification Number"),
    "us_de": ("US-DOS", "Delaware Division of Corporations"),
    "us_ca": ("US-SOS-CA", "California Secretary of State"),
    "us_ny": ("US-DOS-NY", "New York Division of Corporations"),
    "us_tx": ("US-SOS-TX", "Texas Secretary of State"),
    "us_fl": ("US-DOS-FL", "Florida Division of Corporations"),
    "us_wa": ("US-SOS-WA", "Washington Secretary of State"),
    "ca": ("CA-CRA_ACR", "Canada Revenue Agency"),
    "ca_bc": ("CA-BC-REG", "BC Registry Services"),
    "ca_on": ("CA-ON-REG", "Ontario Business Registry"),
    "ca_ab": ("CA-AB-REG", "Alberta Corporate Registry"),
    "br": ("BR-CNPJ", "Cadastro Nacional da Pessoa Juridica"),
    "mx": ("MX-RFC", "Registro Federal de Contribuyentes"),
    "co": ("CO-RUE", "Registro Unico Empresarial"),
    "ar": ("AR-CUIT", "Clave Unica de Identificacion Tributaria"),
    "au": ("AU-ABN", "Australian Business Number"),
    "nz": ("NZ-NZBN", "New Zealand Business Number"),
    "jp": ("JP-JCN", "Corporate Number"),
    "kr": ("KR-CRN", "Corporate Registration Number"),
    "hk": ("HK-CR", "Companies Registry"),
    "sg": ("SG-ACRA", "Accounting and Corporate Regulatory Authority"),
    "in": ("IN-MCA", "Ministry of Corporate Affairs"),
    "cn": ("CN-SAIC", "State Administration for Industry and Commerce"),
    "my": ("MY-SSM", "Suruhanjaya Syarikat Malaysia"),
    "id": ("ID-AHU", "Administrasi Hukum Umum"),
    "ph": ("PH-SEC", "Securities and Exchange Commission"),
    "th": ("TH-DBD", "Department of Business Development"),
    "za": ("ZA-CIPC", "Companies and Intellectual Property Commission"),
    "ng": ("NG-CAC", "Corporate Affairs Commission"),
    "ke": ("KE-RCO", "Registrar of Companies"),
    "gh": ("GH-RGD", "Registrar Generals Department"),
    "ae": ("AE-ADELS", "Abu Dhabi Department of Economic Development"),
    "sa": ("SA-MCI", "Ministry of Commerce and Investment"),
    "il": ("IL-ROC", "Registrar of Companies"),
    "ky": ("KY-CR", "Cayman Islands General Registry"),
    "bm": ("BM-ROC", "Bermuda Registrar of Companies"),
    "vg": ("VG-FSC", "BVI Financial Services Commission"),
    "gg": ("GG-GREG", "Guernsey Registry"),
    "je": ("JE-FSC", "Jersey Financial Services Commission"),
    "im": ("IM-CR", "Isle of Man Companies Registry"),
    "gi": ("GI-CR", "Gibraltar Companies House"),
}
