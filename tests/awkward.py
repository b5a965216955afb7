"""A small synthetic test snapshot in which nearly every row is an edge case.

Values are drawn from short lists so that duplicates, ties and cross-table conflicts are common.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

VALID_TIMESTAMPS = [
    "2025-02-28T10:00:00Z",
    "2025-02-28T10:00:00.000400Z",
    "2025-02-28 10:00:00.000400999",
    "2025-02-28T11:00:00+01:00",
    "2025-03-01T04:00:00+18:00",
    "2025-02-27T22:00:00-12:00",
    "2025-02-28",
    "2025-02-27T23:59:59.999999999Z",
    "2025-02-28T23:59:59.999999-00:00",
    "2025-02-28T23:30:00-00:30",
    "2025-01-29T20:30:00-03:30",
    "2025-01-30T00:59:59+01:00",
    "2024-02-29T12:00:00.5",
    "2023-12-31T23:30:00-02:00",
    "2024-01-01T00:30:00+02:00",
    "2028-01-01T00:00:00+01:00",
    "1969-12-31T23:59:59.9995Z",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025",
    "10:00:00",
    "2025-02-29",
    "0000-01-01",
    "2025-02-28Z",
    "2025-02-28T10:00",
    "2025-02-28T24:00:00",
    "2025-02-28T23:59:60Z",
    "2025-02-28t10:00:00z",
    "2025-02-28T10:00:00.Z",
    "2025-02-28T10:00:00.1234567890Z",
    "2025-02-28T10:00:00+18:01",
    "2025-02-28T10:00:00+01:60",
    "2025-02-28T10:00:00+0100",
    "2025-02-28T10:00:00Z\n",
    " 2025-02-28",
    "２０２５-02-28",
]
PATHS = [
    "",
    "/",
    "//ols4//x/",
    "/ols4/ontologies/efo",
    "/ols4/ontologies//ols4/ontologies/Vex_Core/terms",
    "/ols4/api/EFO_0000001",
    "/ols4/core/efo2/vex",
    "/OLS4/ontologies/--",
    "/gwas/api/v1/a_b",
    "/gwas/api/v🌱/aXb#c",
    "/gwas/100%\\\n",
    "/lit*/é",
    "/pub/databases/gwas/f 1.tsv",
    "/pub/databases/star*x",
]
QUERY_STRINGS = [
    "",
    "",
    "?",
    "?a=&b",
    "?a=&a=2&%61=3",
    "?=v&&x==",
    "?trait=diabetes&page=0&size=20",
    "?ontologyId=efo",
    "?q=x+y%20%2520%zz%&r=?#;",
    "?q=%E9%F0%9F%8C%ED%A0%80%C3%A9%+1",
    '?t=%09%0A"%5C/&🌱=1&￮=2',
    "?" + "%C3%A9" * 100 + "=fits",
    "?" + "k" * 101 + "=too-long",
    "?" + "k" * 101 + "=",
]
COUNTRIES = [
    "Unknown",
    "Zenmark, Republic of",
    "Arlé",
    "Arle\u0301",
    "arlé",
    "Arlé ",
    "🌱" * 255,
]
LOGGED_COUNTRIES = [*COUNTRIES, None, None, "", "Newland", "x" * 256]
RESOURCES = ["OLS", "GWAS", "STRAINS_DEV", "ols", "OLS ", "ALL", "idle"]
NAMES_AND_VALUES = [
    ("ontologyId", ["efo", "EFO", "vex_core", "", "--", "only here", None]),
    ("trait", ["diabetes", "diabetes", "Diabetes", None]),
    ("page", ["0", "0", "00"]),
    ("size", ["20"]),
    ("", ['"\\\t/é ', "🌱" * 20_000]),
    ("🌱", ["1"]),
    ("￮", [str(n) for n in range(14)]),
]
PARAMETER_TEXTS = [
    "{}",
    "{ }",
    '{"ontologyId":"efo"}',
    '{"trait":"diabetes"}',
    '{"tr\\u0061it": "di\\u0061betes"}',
    '{"trait": "none", "trait": "diabetes"}',
    '{"trait": "diabetes", "trait": null}',
    '{"trait":null}',
    '{"size": "20", "page": "0"}',
    '{"page":"0","size":"20"}',
    '{"🌱":"1","￮":"2"}',
    '{"￮":"2","🌱":"1"}',
    '{"trait":"diabetes"} x',
    '{"trait":"diabetes"},{}',
    '{"trait":"diabetes",}',
    "{'trait':'diabetes'}",
    '[{"trait":"diabetes"}]',
    "null",
    " ",
    "",
]
MALFORMED_FILES = [
    "",
    " \n",
    "[",
    "[1,]",
    "[1] x",
    "[1]]",
    "[1][2]",
    "1,2",
    "{}{}",
    "['a']",
    "[NaN]",
]
EDGE_CASE_FILES = ["[]", " [ ]\n", "null", "42", '"text"', "{}", "[[]]"]
EDGE_CASE_ENTRIES = [
    None,
    7,
    [],
    {},
    json.dumps({"_source": {"@timestamp": VALID_TIMESTAMPS[0]}}),
    [{"_source": {"@timestamp": VALID_TIMESTAMPS[0]}}],
    {"_source": None},
    {"_source": json.dumps({"@timestamp": VALID_TIMESTAMPS[0]})},
    {"_source": {"@timestamp": 1740736800000}},
    {"_source": {"@timestamp": VALID_TIMESTAMPS[0], "geo": "{}"}},
    {"_source": {"@timestamp": VALID_TIMESTAMPS[0], "geo": ""}},
    {"_source": {"@timestamp": VALID_TIMESTAMPS[0], "geo": []}},
    {
        "_source": {
            "@timestamp": VALID_TIMESTAMPS[0],
            "geo": None,
            "url": {"path": "/nested"},
        }
    },
    {
        "_source": {
            "@timestamp": VALID_TIMESTAMPS[0],
            "url.path": 42,
            "geo": {"country_name": True},
        }
    },
    {
        "_source": {
            "@timestamp": VALID_TIMESTAMPS[0],
            "url.path": None,
            "file_name": "/pub/f?x=1",
        }
    },
    {
        "_source": {
            "@timestamp": VALID_TIMESTAMPS[1],
            "url.path": "",
            "file_name": "/pub/f",
        },
        "sort": "x",
    },
]
CONFIG = [
    ("OLS", "www.example.org", ["/ols4/", "/ols4/ontologies/", "/ols4/", None]),
    ("OLS", "WWW.example.org", ["/ols4/"]),
    ("OLS", "www.example.org", ["/ols4/"]),
    ("GWAS", "www.example.org", ["/gwas/", "/pub/databases/gwas*", "/lit*/", "/*x"]),
    ("GWAS", None, ["/pub/databases/gwas*", "/pub/databases/star**", "/gwas/"]),
    ("_whole: host é%20", "Other.example.org", ["/*"]),
    ("blank host", "", ["/"]),
    ("r" * 101, "other.example.org", ["/gwas/api/"]),
    ("no patterns", "www.example.org", []),
    ("null patterns", "www.example.org", None),
]


def tables() -> dict[str, list[tuple]]:
    rng = Random(7)
    return {
        "resource_config": CONFIG,
        "staged_files": _generate_staged_files(rng),
        "wide_requests": _generate_wide_requests(rng),
        **_hits(rng),
        **_generate_store_tables(rng),
        **_generate_searches(rng),
    }


def _random_timestamp_text(rng: Random) -> str | None:
    return rng.choice(
        rng.choice(
            [
                VALID_TIMESTAMPS[:6],
                VALID_TIMESTAMPS[:6],
                VALID_TIMESTAMPS,
                INVALID_TIMESTAMPS,
            ]
        )
    )


def _random_url(rng: Random) -> str:
    return rng.choice(PATHS) + rng.choice(QUERY_STRINGS)


def _hits(rng: Random) -> dict:
    def make_common_fields() -> tuple:
        geo = rng.choice([None, *[{"country_name": rng.choice(LOGGED_COUNTRIES)}] * 9])
        url = rng.choice([None, *[_random_url(rng)] * 19])
        return (
            url,
            geo,
            datetime(2025, 2, 28) + timedelta(seconds=rng.uniform(0, 300_000)),
        )

    hosts = [
        "www.example.org",
        "WWW.Example.ORG",
        "other.example.org",
        "www.example.org:443",
        "",
    ]
    web_hits = [
        (
            rng.randrange(-5, 200),
            _random_timestamp_text(rng),
            rng.choice([*hosts, None]),
            *make_common_fields(),
        )
        for _ in range(1500)
    ]
    ftp_hits = [
        (rng.randrange(200), _random_timestamp_text(rng), *make_common_fields())
        for _ in range(400)
    ]
    return {"web_hits": web_hits + web_hits[:100], "ftp_hits": ftp_hits + ftp_hits[:40]}


def _generate_staged_files(rng: Random) -> list[tuple]:
    def make_entry() -> dict:
        geo = {"country_name": rng.choice(LOGGED_COUNTRIES)}
        return {
            "_source": {
                "@timestamp": _random_timestamp_text(rng),
                "url.path": _random_url(rng),
                "geo": geo,
            }
        }

    def make_file_text() -> str:
        entries = [make_entry() for _ in range(80)] + rng.sample(EDGE_CASE_ENTRIES, 8)
        rng.shuffle(entries)
        indent = rng.choice([None, 1])
        return json.dumps(entries, indent=indent, ensure_ascii=rng.random() < 0.5)

    files = {
        f"{day}/{resource}/{name}.json": make_file_text()
        for day in ("2025/02/28", "2025/2/3")
        for resource in ("OLS", "GWAS", "_new: é%20")
        for name in ("B", "_a", "a b")
    }
    files |= {
        f"2025/02/28/only broken/{n}.json": text
        for n, text in enumerate(MALFORMED_FILES)
    }
    files |= {
        f"2025/02/28/nothing usable/{n}.json": text
        for n, text in enumerate(EDGE_CASE_FILES)
    }
    files["2025/02/28/ols/lone.json"] = json.dumps(
        {"_source": {"@timestamp": VALID_TIMESTAMPS[0]}}
    )
    files["2025/02/28/OLS/odd.json"] = json.dumps(EDGE_CASE_ENTRIES)
    files["2024/09/01/OLS/copy.json"] = files["2025/02/28/OLS/B.json"]
    files[f"2025/02/28/{'r' * 101}/a.json"] = make_file_text()
    ignored = [
        "a.json",
        "2025/02/28/a.json",
        "2025/02/28_old/OLS/a.json",
        "2025/02/28/OLS/a.JSON",
    ]
    files |= {
        path: make_file_text() for path in [*ignored, "2025/02/28/OLS/retry/a.json"]
    }
    base_time = datetime(2025, 3, 1)
    return [
        (*file, base_time - timedelta(hours=rng.randrange(5000)))
        for file in files.items()
    ]


def _random_boundary_time(rng: Random) -> tuple[date, datetime]:
    """Return a logged date and a timestamp near a time boundary used by a job or report."""
    base_time = rng.choice(
        [datetime(2025, 2, 28, 10)] * 4
        + [datetime(2025, 2, day, 23, 59, 30) for day in (14, 15, 21, 22)]
        + [datetime(2025, 1, 30, 6, 30), datetime(2024, 12, 1), datetime(2024, 9, 9)]
    )
    micros = rng.choice([0, 0, 0, 400, 400, -1, 59_999_999, 60_000_000, 3_660_000_000])
    timestamp = base_time + timedelta(microseconds=micros)
    return (
        timestamp + timedelta(hours=rng.choice([0, 0, 0, -12, 18]))
    ).date(), timestamp


def _generate_store_tables(rng: Random) -> dict:
    resources = list(enumerate(RESOURCES, -2))
    active_ids = [resource_id for resource_id, _ in resources[:-1]]
    fanout_paths = [f"/ols4/t/{n}/{n % 2}/x/y{'/z' * (n % 3)}" for n in range(24)] + [
        "/ols4/t/*"
    ]
    deep_paths = ["/d" * depth for depth in (9, 20, 45)]
    keys = [(path, resource_id) for path in PATHS[:-1] for resource_id in active_ids]
    keys += [(path, active_ids[0]) for path in fanout_paths] + [
        (path, active_ids[1]) for path in deep_paths
    ]
    endpoints = [(3 * n, *key) for n, key in enumerate(keys)]
    hot_endpoints = [
        endpoint for endpoint in endpoints if endpoint[2] in active_ids[:2]
    ]

    country_by_key = {}
    for _ in range(1200):
        endpoint_id, _, resource_id = rng.choice(
            rng.choice([endpoints, hot_endpoints, hot_endpoints])
        )
        # A request may reference an endpoint that belongs to another resource.
        resource_id = rng.choice([resource_id] * 9 + active_ids[:1])
        day, timestamp = _random_boundary_time(rng)
        country_by_key[day, resource_id, endpoint_id, timestamp] = rng.choice(
            [None, *range(6)]
        )
    requests = [
        (5 * n, *key, country)
        for n, (key, country) in enumerate(country_by_key.items())
    ]
    request_params = [
        (request_id, day, name, rng.choice(values))
        for request_id, day, *_ in requests
        for name, values in rng.choices(NAMES_AND_VALUES, k=rng.choice([0, 0, 1, 3, 7]))
    ]
    rng.shuffle(request_params)
    return {
        "resources": resources,
        "countries": list(enumerate(COUNTRIES)),
        "endpoints": endpoints,
        "requests": requests,
        "request_params": [(n, *param) for n, param in enumerate(request_params)],
    }


def _generate_wide_requests(rng: Random) -> list[tuple]:
    def make_row() -> tuple:
        endpoint = rng.choice(PATHS[2:6]) + rng.choice(["", "", "?ontologyId=efo"])
        parameters = rng.choice(["{}", rng.choice(PARAMETER_TEXTS)])
        country = rng.choice(["", *COUNTRIES])
        resource = rng.choice(RESOURCES[:2] * 4 + RESOURCES)
        return *_random_boundary_time(rng), resource, endpoint, country, parameters

    return [(insert_no, *make_row()) for insert_no in rng.sample(range(10_000), 1500)]


def _generate_searches(rng: Random) -> dict:
    def choose_or_none(values: list):
        return rng.choice(values) if rng.random() < 0.4 else None

    def make_criteria() -> tuple:
        days = [date(2024, 12, 1), date(2025, 2, 21), date(2025, 2, 28)]
        prefixes = [
            "",
            "%",
            "_",
            "/gwas/api/v_/a_b",
            "/gwas/api/v_/a\\_b",
            "/gwas/100\\",
        ]
        prefixes += [
            "/gwas/100\\%\\\\_",
            "/\\ols4",
            "%efo",
            "/ols4/.*",
            "/gwas/api/v🌱/_",
            PATHS[4],
        ]
        return (
            rng.choice(
                [*RESOURCES, "OLS", "OLS", "GWAS", "all", "all", "gwas", "", None]
            ),
            choose_or_none(days),
            choose_or_none(days),
            choose_or_none(
                [
                    "efo",
                    "EFO",
                    " efo",
                    "core vex",
                    "vex_core",
                    "--",
                    "",
                    " \t",
                    "\u00a0",
                ]
            ),
            choose_or_none([*COUNTRIES, "", "All", "Nowhere"]),
            choose_or_none(prefixes),
        )

    def make_param_pairs() -> list | None:
        pairs = [
            ("trait", "diabetes"),
            ("trait", "x"),
            ("trait", ""),
            ("", "x"),
            (None, "x"),
        ]
        pairs += [("page", "0"), ("size", None), ("🌱", "1"), ("￮", "2"), None]
        return rng.choice([None, [], rng.choices(pairs, k=1), rng.choices(pairs, k=3)])

    param_texts = [*PARAMETER_TEXTS, '{"page": 0}', '{"page": ["0"]}', '{"page": {}}']
    return {
        "api_searches": [
            (n, *make_criteria(), choose_or_none(param_texts)) for n in range(500)
        ],
        "form_searches": [
            (n, *make_criteria(), make_param_pairs()) for n in range(200)
        ],
    }
