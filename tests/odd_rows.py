"""Edge-case rows for each input table. All data is synthetic, and the malformed files are intentional."""

from datetime import datetime, timedelta, timezone

NOON = datetime(2025, 3, 10, 12, tzinfo=timezone.utc)
HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)
BASE_ID = 9_000_000_000
LONG_NAME = " and ".join(
    f"Vorn{letter} Harbour Services {number}"
    for number, letter in enumerate("abcdefghijklmnop")
)

NAMES = [
    None,
    "",
    " \t ",
    "***",
    "GmbH",
    "S.A.R.L.",
    "NA",
    "nan",
    "x",
    "q x",
    "Zelmor Ltd",
    "ZELMOR Inc.",
    "Tarvik Ondra Holding",
    "Holding Ondra Tarvik",
    "Tarvik Tarvik Ondra",
    "Straßel & Co. KG",
    "Vælö A/S",
    "Q.R.Zelmor",
    "İstanbul Ĳssel ǅem",
    "Ondra Café ٣",
    "ΟΔΥΣΣΕΥΣ Τραδινγ",
    "Тарвик Холдинг",
    "タビカ ガラ",
    "𠮷𐐀a.b. 😀 Holding",
    'Pipe | "Quote" \\ Back\\"slash\\',
    "Two\r\nLines\rand\nmore ",
    LONG_NAME,
    LONG_NAME.replace("Services 7", "Service 7"),
]
HOT_KEY_NAME = "Tarvik Ondra Holding B.V."

TABLES = {
    "companies": [
        *((BASE_ID + number, name) for number, name in enumerate(NAMES)),
        *((BASE_ID + 100 + number, "Same Name Holding") for number in range(60)),
        (-5, "Ondra Minus"),
        (2**63 - 1, "Ondra Maximum"),
    ],
    "labelled_names": [
        *(
            (BASE_ID + number, name, BASE_ID + number)
            for number, name in enumerate(NAMES)
        ),
        *(
            (
                BASE_ID + 100 + number,
                HOT_KEY_NAME,
                (BASE_ID + 12, BASE_ID + 13, -1, None, 7)[number % 5],
            )
            for number in range(60)
        ),
        (BASE_ID + 200, None, BASE_ID + 12),
        (BASE_ID + 201, "ꙮꙮꙮ", BASE_ID + 12),
        (BASE_ID + 202, "Ondra Maximum", 2**63 - 1),
    ],
    "source_names": [
        *((BASE_ID + number, name, None) for number, name in enumerate(NAMES)),
        *(
            (BASE_ID + 100 + number, HOT_KEY_NAME, f"sender_{number % 3}")
            for number in range(40)
        ),
        *[(-3, "Ondra Minus", "")] * 40,
    ],
    "name_files": [
        (BASE_ID + number, "../same.csv", text)
        for number, text in enumerate(
            [
                None,
                "",
                "\ufeff\r\n\n",
                "test_index|name",
                "test_index,name\n1,Ondra Minus",
                " test_index|name\n1|Ondra Minus",
                '\ufeff"name"|"test_"index|name\r"Ondra | ""Minus"""| +7 |other\rNA|8\r\r|9|\rx|1|2|3\rlonely',
                "test_index|name\n1|Ondra Minus\n1|Ondra Maxim\n1|Ondra Minus\n9223372036854775808|x\n1.0|x\n٣|x\n",
                'test_index|name\n2|"never closed\n3|Ondra Minus\n',
            ]
        )
    ],
    "company_changes": [
        (BASE_ID + 1, BASE_ID + 10, "delete", None, NOON),
        (BASE_ID + 2, BASE_ID + 10, "update", "Too Late", NOON - HOUR),
        (BASE_ID + 4, BASE_ID + 12, "update", "Ondra Minus", NOON),
        (BASE_ID + 3, BASE_ID + 12, "delete", None, NOON),
        (BASE_ID + 4, BASE_ID + 12, "update", "Ondra Minus", NOON),
        (BASE_ID + 5, BASE_ID + 900, "delete", None, NOON),
        (BASE_ID + 6, BASE_ID + 901, "update", "Brand New Holding", NOON),
        (BASE_ID + 7, BASE_ID + 14, "DELETE", None, NOON),
        (BASE_ID + 8, BASE_ID + 15, "insert", "STRASSEL CO", NOON),
        (BASE_ID + 9, BASE_ID + 100, "delete", "Same Name Holding", NOON),
    ],
    "name_feed": [
        *(
            (BASE_ID + number, BASE_ID + number, name, None, None, None, NOON)
            for number, name in enumerate(NAMES)
        ),
        *(
            (
                BASE_ID + 100 + n,
                BASE_ID + 100,
                HOT_KEY_NAME,
                "busy",
                "",
                NOON - n * MICROSECOND,
                NOON + HOUR,
            )
            for n in range(300)
        ),
        *[
            (
                BASE_ID + 500,
                BASE_ID + 100,
                "Ondra Minus",
                "Busy",
                None,
                NOON,
                NOON + 100 * HOUR,
            )
        ]
        * 200,
        (
            BASE_ID + 501,
            -3,
            None,
            "",
            None,
            datetime(1969, 12, 31, 23, 30, tzinfo=timezone.utc),
            NOON,
        ),
    ],
}
