"""Small test tables covering edge cases. All data, including the corrupted lines, is synthetic."""

import io
import math
from datetime import UTC, datetime, timedelta
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from spectraloom.layout import MODEL_INPUTS, PARAMETERS
from spectraloom.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf

LO = np.array([0.01865, 0.05, 0.64, 0.84, 1.61, 2.0, 0.5, 0.0])
HI = np.array([0.02625, 0.255, 0.82, 1.1, 3.91, 4.0, 1.0, 5.0])
LABELS = {name: name for name in PARAMETERS} | {"ln10_10_a_s": "ln10^{10}A_s"}
AXIS = np.array(
    [
        10 ** (decade - 5 + i / (20 * (decade + 1)))
        for decade in range(6)
        for i in range(20 * (decade + 1))
    ]
)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}


def as_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def add_file(folder: Path | str, name: str, rows: list[tuple]) -> None:
    """Atomically append a Parquet file to a table."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(as_table(name, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as two files so that related rows are read by different tasks."""
    for name, rows in tables.items():
        add_file(folder, name, rows[0::2])
        add_file(folder, name, rows[1::2])
    return str(folder)


def make_timestamp(minutes: float, seconds: int = 0) -> datetime:
    return datetime(2026, 3, 1, 8, tzinfo=UTC) + timedelta(
        minutes=minutes, seconds=seconds
    )


def sample(number: int, **changed: float | None) -> list:
    """Return a deterministic point in the parameter space, seeded by ``number``, with optional overrides."""
    values = LO + (HI - LO) * np.random.default_rng(number).random(8)
    return list((dict(zip(PARAMETERS, values.tolist())) | changed).values())


def spectrum(kind: str, parameters: list) -> np.ndarray:
    """Return a smooth spectrum. The boost is exactly 1 for the first ten modes."""
    omega_b, omega_cdm, h, n_s, amplitude, c_min, eta_0, z = parameters
    if kind == "boost":
        return 1 + c_min * AXIS**eta_0 / (1 + z) * (np.arange(420) >= 10)
    turnover = 1 + (10 * AXIS / (omega_b + omega_cdm)) ** 2
    return 1e5 * math.exp(amplitude) * AXIS**n_s / (h**3 * turnover**2 * (1 + z) ** 2)


def make_line(
    kind: str,
    parameters: list,
    scale: float = 1.0,
    spelling: str = "%.18e",
    **token_overrides: str,
) -> str:
    """Build a packed shard line. A keyword like ``t12="nan"`` replaces the token at that position."""
    values = [*parameters, *(scale * spectrum(kind, parameters)).tolist()]
    return " ".join(
        token_overrides.get(f"t{i}", spelling % value) for i, value in enumerate(values)
    )


def _make_design() -> list[tuple]:
    rows = [(i, *sample(i)) for i in [*range(14), 16, 17, 4095, 4096]]
    rows += [
        (20, *sample(1)),
        (21, *sample(21, z=0.0)),
        (22, *LO),
        (23, *HI),
        (-3, *sample(30)),
        (-2, *sample(31)),
    ]
    rows += [
        (24, *sample(24, h=None)),
        (25, *sample(25, omega_b=NAN)),
        (26, *sample(26, z=INF)),
    ]
    return rows + [
        (27, *sample(27, n_s=1.2)),
        (2**63 - 1, *sample(32)),
        (2**63 - 2, *sample(33)),
    ]


def _make_shard_lines() -> list[tuple]:
    zero_z_sample = sample(21, z=0.0)
    files = {
        "linear_rank0.dat": [
            (make_line("linear", sample(0)), make_timestamp(0)),
            (make_line("linear", sample(1)), make_timestamp(30)),
            (make_line("linear", sample(2)), make_timestamp(60, 1)),
            (make_line("linear", sample(3)), make_timestamp(60, 1)),
            (make_line("linear", sample(4)), None),
            (make_line("linear", zero_z_sample, t7="-0.0"), make_timestamp(9, 59)),
            ("", make_timestamp(10)),
            (" \t ", None),
            ("  # Δk geprüft: 1 2 3", make_timestamp(200)),
        ],
        "boost_rank0.dat": [
            (make_line("boost", sample(0)), make_timestamp(5)),
            (make_line("boost", sample(1)), make_timestamp(35, 1)),
            (make_line("boost", sample(2)), make_timestamp(55, 1)),
            (make_line("boost", sample(4)), make_timestamp(61)),
            (make_line("boost", sample(5)), make_timestamp(10)),
            (make_line("boost", zero_z_sample, t7="0"), make_timestamp(10)),
        ],
        "linear_rank10.dat": [
            (make_line("linear", sample(0), 1.001), make_timestamp(1)),
            (
                "\t"
                + make_line("linear", sample(1), spelling="%+.17E").replace(" ", " \t ")
                + "  # again",
                make_timestamp(31),
            ),
            (make_line("linear", sample(4), 0.99, spelling="%r") + "#", None),
            (make_line("linear", zero_z_sample, 1.5), make_timestamp(9, 59)),
            (make_line("linear", sample(900)), make_timestamp(-300)),
        ],
        "linear_rank2.dat": [
            (make_line("linear", sample(0), 1 + i % 2 / 50), make_timestamp(i % 3))
            for i in range(24)
        ],
        "boost_rank2.dat": [
            (make_line("boost", sample(0)), make_timestamp(2)),
            (make_line("boost", sample(900)), make_timestamp(-296)),
        ],
        "linear_rank007.dat": [
            (make_line("linear", sample(6), t100="NaN", t50="0"), make_timestamp(11)),
            (make_line("linear", sample(6), t0="-nan"), make_timestamp(12)),
            (make_line("linear", sample(25), t0="nan"), make_timestamp(12)),
            (make_line("linear", sample(26), t7="+Infinity"), make_timestamp(12)),
            (
                make_line("linear", sample(7), t427="-INF", t9="1e999"),
                make_timestamp(13),
            ),
            (
                make_line("linear", sample(8), t8="-0.0", t20="-2.5", t21="1e-999"),
                make_timestamp(14),
            ),
            (
                make_line("linear", sample(9), t8=".5", t9="7.", t10="+3E2"),
                make_timestamp(15),
            ),
        ],
        "boost_rank7.dat": [
            *[
                (make_line("boost", sample(9), t30=token, t9="nan"), make_timestamp(16))
                for token in ("1,5", "1e", "0x1p3", "1d0")
            ],
            *[
                (make_line("boost", sample(9), t427=token), make_timestamp(17))
                for token in ("nan(1)", "1f", "1_0", ".", "١", "2\x0c")
            ],
            (make_line("boost", sample(9))[:5000], make_timestamp(18)),
            (
                make_line("boost", sample(9)) + make_line("boost", sample(10)),
                make_timestamp(19),
            ),
            (make_line("boost", sample(9), t200="# cut"), make_timestamp(20)),
        ],
        "boost_rank3_copy.dat": [(make_line("boost", sample(9)), make_timestamp(15))],
        "linear_rank.dat": [(make_line("linear", sample(1003)), make_timestamp(3))],
        "linear_rank1234567890.dat": [
            (make_line("linear", sample(11, eta_0=-0.5)), make_timestamp(4))
        ],
        "linear_rankÄ.dat": [(make_line("linear", sample(12)), make_timestamp(4))],
        "boost_rank5.dat": [("# nothing yet", None)],
        "boost_rank3.DAT": [
            (make_line("boost", sample(3)), make_timestamp(60)),
            ("", make_timestamp(61)),
        ],
        "old_linear_rank3.dat": [("1 2 x", make_timestamp(0))],
        "linear_rank3.dat.bak": [
            (make_line("linear", sample(5), t11="nan"), make_timestamp(10))
        ],
    }
    return [
        (name, 1 + 3 * i, *entry)
        for name, entries in files.items()
        for i, entry in enumerate(entries)
    ]


def _make_failures() -> list[tuple]:
    messages = [
        "halo model: k=1",
        " \tHalo MODEL\n: k=2",
        "halo  model",
        "",
        None,
        ": x",
        "ÄRGER: σ",
        "unknown",
        "\x0cx",
    ]
    rows = [
        (5 + i, i % 3, make_timestamp(i), message) for i, message in enumerate(messages)
    ]
    return rows + [
        rows[0],
        (24, 99, None, None),
        (24, 99, None, None),
        (24, 7, None, "late"),
        (777, 0, make_timestamp(1), "a:b:c"),
    ]


def make_prepared_rows(
    kind: str, split: str, sample_ids: range | list[int]
) -> dict[str, list[tuple]]:
    """Build valid rows for both prepared tables, using the sample IDs as row IDs."""
    return {
        "prepared_params": [(i, kind, split, *sample(i)) for i in sample_ids],
        "prepared_spectra": [
            (i, kind, split, np.log10(spectrum(kind, sample(i))).tolist())
            for i in sample_ids
        ],
    }


def union_tables(*parts: dict[str, list[tuple]]) -> dict[str, list[tuple]]:
    return {name: [row for part in parts for row in part[name]] for name in parts[0]}


def _make_prepared_tables() -> dict[str, list[tuple]]:
    valid_spectrum = np.log10(spectrum("linear", sample(100))).tolist()
    invalid_spectra = [
        None,
        [],
        valid_spectrum[:419],
        [*valid_spectrum, 1.0],
        [NAN, None],
    ]
    invalid_spectra += [
        [invalid_value, *valid_spectrum[1:]] for invalid_value in (None, NAN, INF, -INF)
    ]
    splits = [("train", "test")[i % 2] for i in range(len(invalid_spectra))]
    duplicates = [
        (5100, "linear", "train", 100),
        (5101, "linear", "test", 100),
        (5102, "linear", "test", 100),
    ]
    duplicates += [
        (5103, "boost", "test", 100),
        (5104, "boost", "train", 1000),
        (5105, "linear", "train", 900),
    ]
    edge_cases = {
        "prepared_params": [
            *[
                (5000 + i, "linear", split, *sample(2))
                for i, split in enumerate(splits)
            ],
            *[
                (i, kind, split, *sample(sample_id))
                for i, kind, split, sample_id in duplicates
            ],
            (5200, "boost", "train", *sample(5200)),
            (5202, "linear", "train", *sample(5202)),
        ],
        "prepared_spectra": [
            *[
                (5000 + i, "linear", splits[i], values)
                for i, values in enumerate(invalid_spectra)
            ],
            *[
                (i, kind, split, np.log10(spectrum(kind, sample(sample_id))).tolist())
                for i, kind, split, sample_id in duplicates
            ],
            (5201, "boost", "test", [NAN, *valid_spectrum[1:]]),
            (5202, "linear", "test", valid_spectrum),
            (
                5203,
                "boost",
                "test",
                [
                    value + 0.01 * (-1) ** i * (i > 400)
                    for i, value in enumerate(valid_spectrum)
                ],
            ),
        ],
    }
    return union_tables(
        make_prepared_rows("linear", "train", range(100, 250)),
        make_prepared_rows("linear", "test", range(1000, 1012)),
        make_prepared_rows("boost", "train", range(2000, 2110)),
        make_prepared_rows("boost", "test", range(3000, 3006)),
        edge_cases,
    )


def _make_emulators() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(7)
    headers = []
    units = []
    architectures = {
        "linear_main": (6, 5, 4),
        "linear_small": (24, 24),
        "boost_main": (5,),
        "boost_small": (3,),
    }
    for name, hidden_sizes in architectures.items():
        kind, inputs = name.split("_")[0], (
            MODEL_INPUTS if name.endswith("main") else PARAMETERS[::-1]
        )
        order = [PARAMETERS.index(parameter) for parameter in inputs]
        log_spectra = np.log10([spectrum(kind, sample(i)) for i in range(40)])
        scalers = (
            (LO + HI)[order] / 2,
            (HI - LO)[order] / 3,
            log_spectra.mean(0),
            log_spectra.std(0) + 1e-3,
        )
        headers.append((name, kind, inputs, *scalers))
        for layer, (n_inputs, n_units) in enumerate(pairwise([8, *hidden_sizes, 420])):
            for unit in range(n_units):
                activation_params = (
                    (None, None)
                    if layer == len(hidden_sizes)
                    else (rng.normal(1, 0.5), rng.random())
                )
                weights = rng.normal(0, 0.7 / n_inputs**0.5, n_inputs)
                units.append(
                    (name, layer, unit, weights, rng.normal(0, 0.2), *activation_params)
                )
    return {"emulators": headers, "emulator_units": units[::-1]}


def config(config_id: int, **changed) -> tuple:
    fields = {
        "title": "made up",
        "h": 0.7,
        "omega_b": 0.022,
        "omega_cdm": 0.12,
        "n_s": 0.96,
        "a_s": 2e-9,
    }
    fields |= {
        "tau": 0.05,
        "m_nu": 0.06,
        "n_ncdm": 1,
        "n_ur": 2.03,
        "redshifts": [0.0, 0.8],
    }
    fields |= {"kh_min": 1e-3, "kh_max": 1.0, "n_points": 7}
    return config_id, *(fields | changed).values()


def _make_configs() -> list[tuple]:
    overrides = [
        {},
        {"redshifts": [1.5, None, 0.0, -0.0, 1.5, NAN, -1.0, INF, 0.12345678]},
        {"h": 0.65},
        {"a_s": -1.0},
    ]
    overrides += [{"h": value} for value in (None, 0.0, NAN)]
    overrides += [{"redshifts": value} for value in (None, [], [None])]
    overrides += [{"n_points": value} for value in (None, 0, 1, 2)]
    overrides += [
        {"kh_min": 2.0},
        {"kh_max": INF},
        {"kh_min": None},
        {"n_s": NAN, "title": None},
    ]
    overrides += [
        {"tau": None, "n_ur": NAN, "n_ncdm": None},
        {"n_points": 4100, "redshifts": [6.0]},
    ]
    return [config(i, **override) for i, override in enumerate(overrides)]


def make_curve(
    config_id: int,
    solver: str,
    flavor: str,
    z: float,
    kh: np.ndarray,
    h: float = 0.7,
    minute: int = 0,
) -> list:
    """Build one curve's points. Solver b diverges from solver a at high k, and later versions have higher power."""
    k = kh * h
    power = (
        3e6
        * k
        / (1 + (70 * k) ** 2) ** 2
        / (1 + z) ** 2
        * (1 + k * (flavor == "nonlinear"))
        * (1 + minute / 1000)
    )
    points = (
        zip(kh, power * h**3) if solver == "a" else zip(k, power * (1.002 + 0.1 * k))
    )
    return [
        (config_id, solver, flavor, z, i, *map(float, point), make_timestamp(minute))
        for i, point in enumerate(points)
    ]


def _make_points() -> list[tuple]:
    grid = np.geomspace(1e-3, 1, 7)
    variants = list(product("ab", ("linear", "nonlinear")))
    rows = [
        point
        for config_id, z in [
            (0, 0.0),
            (0, 0.8),
            (0, 2.5),
            (0, 7.0),
            (3, 0.0),
            (4, 0.0),
            (6, 0.0),
            (10, 0.0),
            (99, 0.0),
        ]
        for variant in variants
        for point in make_curve(config_id, *variant, z, grid)
    ]
    rows += make_curve(0, "b", "nonlinear", 0.0, grid) + make_curve(
        0, "b", "nonlinear", 0.8, grid[:4], minute=20
    )
    rows += [
        (0, "a", "nonlinear", 2.5, i, float(grid[i]), NAN, make_timestamp(9))
        for i in range(7)
    ]
    invalid_powers = [
        (None, 1.0),
        (0.0, 2.0),
        (-0.0, -2.0),
        (0.0, 0.0),
        (INF, INF),
        (-3.0, NAN),
    ]
    for (i, powers), flavor_index in product(enumerate(invalid_powers), (0, 1)):
        rows.append(
            (
                3,
                "b",
                ("linear", "nonlinear")[flavor_index],
                0.0,
                i,
                grid[i] * 0.7 if i else None,
                powers[flavor_index],
                make_timestamp(5),
            )
        )
    rows += [
        point
        for flavor in ("linear", "nonlinear")
        for point in make_curve(1, "a", flavor, 1.5, grid)
    ]
    rows += make_curve(
        1, "b", "nonlinear", 1.5, np.geomspace(5e-3, 0.5, 40)
    ) + make_curve(1, "b", "linear", 1.5, grid[3:4])
    rows += (
        make_curve(2, "a", "nonlinear", 0.0, grid, 0.65)
        + make_curve(2, "a", "linear", 0.0, grid, 0.65)[1::2]
    )
    return rows + make_curve(2, "b", "linear", 0.8, np.geomspace(50, 90, 8), 0.65)[1:]


STUDY_MODES = {"coarse": slice(4, 404, 8), "ü.2": slice(300, 420, 40)}


def make_archive(save=np.savez, **arrays) -> bytes:
    save(buffer := io.BytesIO(), **arrays)
    return buffer.getvalue()


def make_parameter_archive(samples: list[list], **changed) -> bytes:
    columns = dict(zip(LABELS.values(), np.reshape(samples, (-1, 8)).T)) | changed
    return make_archive(
        **{
            label: values
            for label, values in reversed(columns.items())
            if values is not None
        }
    )


def make_archive_pair(
    batch_id: int, study: str, kind: str, split: str, sample_ids: range, **changed
) -> list[tuple]:
    modes = STUDY_MODES[study]
    log_spectra = np.log10([spectrum(kind, sample(i)) for i in sample_ids]).reshape(
        -1, 420
    )[:, modes]
    spectra_archive = make_archive(
        np.savez_compressed,
        **{"features": np.asfortranarray(log_spectra), "modes": AXIS[modes]} | changed,
    )
    return [
        (
            batch_id,
            study,
            f"{kind}_params_{split}.npz",
            make_parameter_archive([*map(sample, sample_ids)]),
        ),
        (batch_id, study, f"{kind}_logpower_{split}.npz", spectra_archive),
    ]


def _make_archive_files() -> list[tuple]:
    valid_files = make_archive_pair(
        10, "coarse", "linear", "train", range(70)
    ) + make_archive_pair(9, "coarse", "linear", "train", range(70, 130))
    valid_files += 2 * make_archive_pair(
        9, "coarse", "linear", "test", range(200, 212)
    ) + make_archive_pair(9, "coarse", "boost", "test", range(0))
    valid_files += make_archive_pair(
        1,
        "ü.2",
        "linear",
        "train",
        range(2),
        features=np.float32([[0.1, 1, 2], [NAN, -INF, 0]]),
    )
    invalid_files = (
        make_archive_pair(2, "ü.2", "linear", "train", range(2))[:1]
        + make_archive_pair(2, "ü.2", "boost", "test", range(2))[1:]
    )
    invalid_files += make_archive_pair(
        3, "ü.2", "linear", "train", range(2), modes=AXIS[:3]
    )
    invalid_files += make_archive_pair(
        3, "ü.2", "linear", "test", range(2), features=np.zeros((3, 3))
    )
    invalid_files += [
        (*row[:3], row[3][:size])
        for row, size in zip(
            make_archive_pair(4, "ü.2", "boost", "train", range(2)), (300, 0)
        )
    ]
    design = [
        sample(0),
        sample(1, c_min=NAN, eta_0=9.0),
        sample(2, z=NAN),
        sample(3, h=0.9),
        sample(0),
    ]
    designs = [(9, "coarse", make_parameter_archive(design))] * 2 + [
        (1, "ü.2", make_parameter_archive(design[:1]))
    ]
    designs += [
        (2, "ü.2", make_parameter_archive(design, h=None)),
        (3, "ü.2", make_parameter_archive(design, z=[1.0])),
    ]
    misnamed_files = [
        (1, "ü.2", "Design.npz", designs[0][2]),
        (1, "ü.2", "old_linear_params_test.npz", designs[0][2]),
    ]
    return (
        valid_files
        + invalid_files
        + misnamed_files
        + [
            (batch_id, study, "design.npz", content)
            for batch_id, study, content in designs
        ]
    )


TABLES = {
    "param_space": [
        (name, i, LABELS[name], LO[i], HI[i]) for i, name in enumerate(PARAMETERS)
    ][::-1],
    "k_modes": list(enumerate(AXIS.tolist()))[::-1],
    "design_samples": _make_design(),
    "shard_lines": _make_shard_lines(),
    "sweep_failures": _make_failures(),
    **_make_prepared_tables(),
    **_make_emulators(),
    "solver_configs": _make_configs(),
    "solver_points": _make_points(),
    "studies": [(study, AXIS[modes]) for study, modes in STUDY_MODES.items()],
    "archive_files": _make_archive_files(),
}

# Tables that grow with the size of the workload.
UNBOUNDED_TABLES = [
    name
    for name in TABLES
    if name not in ("param_space", "k_modes", "emulators", "emulator_units", "studies")
]
