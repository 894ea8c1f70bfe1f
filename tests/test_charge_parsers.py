"""Standard-charge parsers on hand-made files with awkward content."""

from __future__ import annotations

import datetime as dt

from tallyrate.sources import charges as C

# Made-up files for the test: BOM, CRLF, quoted commas and quotes, junk rates,
# lower-case types, revenue code first, blank payer, truncated content.
ODD_FILES = [
    (1, "h1", "﻿hospital_name,last_updated_on,version\r\n Alpha Hospital ,2024-3-5,\r\n"
     "description,code|1,code|1|type,code|2,code|2|type,setting,"
     "standard_charge|acme|hmo|negotiated_dollar,standard_charge|acme|hmo|methodology,"
     "standard_charge|blue-cross o'neil|PPO plan|negotiated_dollar\r\n"
     "\"MRI, brain \"\"w/\"\"\",0361,RC,70553,cpt,outpatient,812.50, Case Rate ,$1\r\n"
     "Knee,470,MS-DRG,,,inpatient,,fee schedule, 512.30 \r\n"
     "Blank,,,,,both,N/A,,0\r\n"
     "Short,99213\r\n"),
    (2, "h1", "hospital_name,last_updated_on,version\n,2024-02-30,2.1\n"
     "description,code|1,code|1|type,setting,payer_name,plan_name,standard_charge|negotiated_dollar,"
     "standard_charge|methodology\n"
     "X ray,71045,CPT,Inpatient,Acme, HMO ,1e3,per diem\n"
     "X ray,71045,CPT,both, ,HMO,100,\n"
     "X ray,71045,hcpcs,both,Beta,,9999999.99,other\n"
     "X ray,71045,CPT,both,Gamma,,10000000,other\n"),
    (3, "h1", "a,b\n1,2\n"),
    (4, "h1", '{"hospital_name": "  ", "last_updated_on": "2024-01-31", "standard_charge_information": ['
     '{"description": " MRI ", "code_information": [{"code": "0361", "type": "RC"}, {"code": " 70553 ", "type": "cpt"}],'
     ' "standard_charges": [{"setting": "INPATIENT", "payers_information": ['
     '{"payer_name": "acme health", "plan_name": " hmo ", "standard_charge_dollar": 99.5, "methodology": "Case Rate"},'
     '{"payer_name": "beta", "plan_name": "", "standard_charge_dollar": "N/A"},'
     '{"payer_name": "beta", "standard_charge_dollar": " 12 "},'
     '{"payer_name": "gamma", "standard_charge_dollar": null}]}]},'
     '{"description": "none", "code_information": [], "standard_charges": []},'
     '{"description": "loc", "code_information": [{"code": "L1"}], "standard_charges": [{"payers_information": ['
     '{"payer_name": "d", "plan_name": "e", "standard_charge_dollar": 5}]}]}]}'),
    (5, "h1", '{"hospital_name": "Cut", "standard_charge_information": [{"description": "x"'),
]


ALPHA = ("Alpha Hospital", dt.date(2024, 3, 5), "2.0.0")
MARCH, JANUARY = ("Registry Name", None, "2.1"), ("Registry Name", dt.date(2024, 1, 31), "2.0.0")
# File, line, then what the file says of itself, and the row: plan, code type, code, name,
# class, negotiated type and rate. JSON rows have no line.
EXPECTED = [
    (1, 4, *ALPHA, "Acme — Hmo", "CPT", "70553", 'MRI, brain "w/"', "professional", "bundle", 812.5),
    (1, 5, *ALPHA, "Blue-Cross O'Neil — Ppo Plan", "MS-DRG", "470", "Knee", "institutional", "negotiated", 512.3),
    (2, 4, *MARCH, "Acme — HMO", "CPT", "71045", "X ray", "professional", "per_diem", 1000.0),
    (2, 6, *MARCH, "Beta", "HCPCS", "71045", "X ray", "institutional", "other", 9999999.99),
    (4, None, *JANUARY, "Acme Health — Hmo", "CPT", "70553", "MRI", "institutional", "bundle", 99.5),
    (4, None, *JANUARY, "Beta", "CPT", "70553", "MRI", "institutional", "negotiated", 12.0),
    (4, None, *JANUARY, "D — E", "OTHER", "L1", "loc", "professional", "negotiated", 5.0),
]


def test_odd_files(spark):
    files = spark.createDataFrame(
        [(fid, hid, f"s3://landing/{fid}.csv", dt.datetime(2024, 1, fid), c) for fid, hid, c in ODD_FILES],
        "file_id bigint, hospital_id string, location string, landed_at timestamp, content string",
    )
    registry = spark.createDataFrame(
        [("h1", "Registry Name", "ridgeway", "11-1111111", "VA", "csv", "")],
        "hospital_id string, name string, network string, ein string, state_code string, fmt string, url string",
    )
    layouts = C.file_layouts(files)
    sniffed = {r.file_id: (r.format, r.pair_count) for r in C.sniff_file_format(files).collect()}
    assert sniffed == {1: ("wide_csv", 2), 2: ("tall_csv", 0), 3: ("short_csv", 0), 4: ("json", 0), 5: ("json", 0)}
    csv = C.wide_csv_rows(layouts, registry).unionByName(C.tall_csv_rows(layouts, registry))
    rows = csv.unionByName(C.json_charge_rows(files, registry), allowMissingColumns=True).select(*C.CSV_OUTPUT)
    want = [(*r, "VA", "11-1111111") for r in EXPECTED]
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(want, key=str)
