"""Plain-Python shredders over xml.etree, written independently of the Spark code, for comparison."""

import xml.etree.ElementTree as ET
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

SPACE = " \t\r\n"


def text(e):
    if e is None:
        return None
    return "" if len(e) else (e.text or "").strip(SPACE)


def child(e, tag):
    if e is None:
        return None
    for c in e:
        if c.tag == tag:
            return c
    return None


def at(e, path):
    """Value at a path of first children ('A/B/@x'); None when absent."""
    steps = [s for s in path.split("/") if s]
    attr = steps.pop()[1:] if steps and steps[-1].startswith("@") else None
    for s in steps:
        e = child(e, s)
    if e is None:
        return None
    return e.get(attr) if attr else text(e)


def below(e, tag):
    return [d for d in e.iter(tag) if d is not e]


def dec(v):
    if v is None or v == "":
        return None
    return Decimal(v).quantize(Decimal(1), rounding=ROUND_HALF_UP)


def docs(rows):
    out = []
    for source_file, xml in rows:
        try:
            out.append((source_file, ET.fromstring(xml)))
        except ET.ParseError:
            pass
    return out


def auditors(rows):
    out = []
    for _f, root in docs(rows):
        head = (at(root, "RepNo"), at(root, "OrganizationPermID"), at(root, "CompanyName"),
                at(root, "CompanyName/@Type"))
        for adv in below(root, "Advisors"):
            for aud in below(adv, "Auditor"):
                out.append(head + (aud.get("Code"), aud.get("Name")))
    return out


def officer_tenure(rows):
    out = []
    for _f, root in docs(rows):
        for ois in below(root, "OfficersInfo"):
            for off in below(ois, "Officer"):
                parts = []
                for role in ("Officer", "Director"):
                    for edge in ("Start", "End"):
                        for part in ("Day", "Month", "Year"):
                            parts.append(at(off, f"NameAndTitle/TenureDates/{role}{edge}/@{part}"))
                out.append((at(root, "RepNo"), off.get("ID"), off.get("OfficerPermID"), *parts))
    return out


def od_education(rows):
    out = []
    for _f, root in docs(rows):
        for off in [e for e in below(root, "Officer") if e in list(child(root, "OfficerList") or [])] if False else \
                [o for lst in root for o in lst if o.tag == "Officer"]:
            for pi in below(off, "PersonInformation"):
                for eh in below(pi, "EducationHistory"):
                    for deg in [c for c in eh if c.tag == "Degree"]:
                        out.append((at(root, "RepNo"), off.get("OfficerPermID"), at(pi, "LastModified/@Date"),
                                    deg.get("Order"), at(deg, "College"), at(deg, "Degree/@ID"), at(deg, "Degree"),
                                    at(deg, "Major")))
    return out


def std_compensation(rows, block="StandardizedCompensation"):
    codes = ["SAL", "BON", "OAC", "TAC", "RSA", "LTP", "AOC", "TLC", "NEC", "FYT"]
    groups = {}
    for _f, root in docs(rows):
        for off in [o for lst in root for o in lst if o.tag == "Officer"]:
            for cp in below(off, "CompensationPeriod"):
                comps = [c for sc in below(cp, block) for c in below(sc, "Compensation")]
                if not comps:
                    continue
                key = (at(root, "RepNo"), at(root, "OrganizationPermID"), off.get("OfficerPermID"),
                       cp.get("EndDate"), at(cp, "Submission/@Type"), at(cp, "CompensationCurrency"),
                       at(root, "Production/@Date"))
                vals = groups.setdefault(key, {c: None for c in codes})
                for c in comps:
                    code, v = c.get("COA"), dec(text(c))
                    if code in vals and v is not None and (vals[code] is None or v > vals[code]):
                        vals[code] = v
    return [k[:6] + tuple(v[c] for c in codes) for k, v in groups.items()]


def std_values_count(rows):
    n = 0
    for _f, root in docs(rows):
        for fs in below(root, "FinancialStatements"):
            for per in below(fs, "Period"):
                for pfs in below(per, "PeriodFilings"):
                    for pf in below(pfs, "PeriodFiling"):
                        for st in below(pf, "Statement"):
                            n += len(below(st, "FV"))
    return n


def delivered(root):
    return (at(root, "Production/@Date") or "").replace("T", " ")[:19]


def newest_lines(layout):
    """One line for each of the first three columns behind the date: that of the newest delivery."""
    newest = {}
    for date, *line in layout:
        key = tuple(line[:3])
        newest[key] = max(newest.get(key, ("",)), (date, *(x or "" for x in line[3:]), tuple(line)))
    return [line[-1] for line in newest.values()]


def std_financials(rows):
    """(RepNo, StatementType, COA, Amount, FilingPeriodType, StatementDate2, LineID) of joined rows."""
    values, layout = [], []
    for _f, root in docs(rows):
        rep = at(root, "RepNo")
        fi = child(root, "FinancialInformation")
        fl = child(fi, "FinancialsLayout")
        if fl is not None:
            for lay in below(fl, "Layout"):
                for mi in below(lay, "MapItem"):
                    layout.append((delivered(root), rep, lay.get("Type"), mi.get("COA"), mi.get("LineID")))
        for fs in below(root, "FinancialStatements"):
            for per in below(fs, "Period"):
                first_type = at(per, "PeriodFilings/PeriodFiling/@PeriodType")
                first_date = at(per, "PeriodFilings/PeriodFiling/@StatementDate")
                for pfs in below(per, "PeriodFilings"):
                    for pf in below(pfs, "PeriodFiling"):
                        for st in below(pf, "Statement"):
                            for fv in below(st, "FV"):
                                amount = text(fv)
                                values.append((rep, st.get("Type"), fv.get("COA"),
                                               float(amount) if amount else None, first_type, first_date))
    layout = newest_lines(layout)
    out = []
    for v in values:
        for lay in layout:
            if v[0] is not None and v[0] == lay[0] and v[1] is not None and v[1] == lay[1] \
                    and v[2] is not None and v[2] == lay[2]:
                line = lay[3]
                out.append(v + (int(dec(line)) if line not in (None, "") else None,))
    return out


def title(s):
    if s is None:
        return None
    out, start = [], True
    for ch in s.lower():
        out.append(ch.upper() if start else ch)
        start = ch in " .,/()-"
    return "".join(out)


def company_contacts(rows):
    """(RepNo, EMail, line1, line2, line3, City, Country, CountryCode, AddressText) rows."""
    parsed = docs(rows)
    streets = {}
    for _f, root in parsed:
        key = (at(root, "RepNo"), at(root, "OrganizationPermID"))
        for ci in below(root, "ContactInfo"):
            for sa in below(ci, "StreetAddress"):
                slot = streets.setdefault(key, {})
                line, value = sa.get("Line"), text(sa)
                if line in ("1", "2", "3") and (slot.get(line) is None or value > slot[line]):
                    slot[line] = value
                slot.setdefault("_any", True)
    out = []
    for _f, root in parsed:
        key = (at(root, "RepNo"), at(root, "OrganizationPermID"))
        if key[0] is None or key[1] is None or key not in streets:
            continue
        lines = [streets[key].get(n) or None for n in ("1", "2", "3")]
        for ci in below(root, "ContactInfo"):
            for adr in below(ci, "Address"):
                city, region, postal = (at(adr, "City") or None, at(adr, "StateOrRegion") or None,
                                        at(adr, "PostalCode") or None)
                country, code = at(adr, "Country"), at(adr, "Country/@Code")
                street = "\n".join(x for x in lines if x is not None)
                city_block = ", ".join(x for x in (title(city), region, postal) if x is not None)
                country_block = ", ".join(x for x in (title(country), code) if x is not None)
                blocks = [b for b in (street, city_block, country_block) if b]
                address = "\n".join(blocks) if (city_block or country_block) else None
                out.append((key[0], at(ci, "EMail"), *lines, city, country or None, code or None, address))
    return out


def competitors(rows):
    """Competitor rows of each distinct document text (identical texts count once)."""
    seen, out = set(), []
    for raw in dict.fromkeys(x for _f, x in rows):
        try:
            root = ET.fromstring(raw)
        except ET.ParseError:
            continue
        if raw in seen:
            continue
        seen.add(raw)
        ids = {}
        for c in below(root, "CoID"):
            t, v = c.get("Type"), text(c)
            if t is not None and (t not in ids or v > ids[t]):
                ids[t] = v
        if not below(root, "CoID"):
            continue
        for comp in below(root, "Competitor"):
            cids = [c for c in comp if c.tag == "CompID"]
            vals = [text(cids[n]) if len(cids) > n else None for n in range(4)]
            out.append((ids.get("RepNo"), ids.get("OrganizationPermID"), *vals,
                        at(comp, "CompCoType"), at(comp, "CompCoStatus")))
    return out


def csf_financials(rows):
    """(RepNo, StatementType, LineID text, Amount, layout COA, STDLineID) of joined rows."""
    values, layout = [], []
    for _f, root in docs(rows):
        rep = at(root, "RepNo")
        fl = child(child(root, "FinancialInformation"), "FinancialsLayout")
        if fl is not None:
            for lay in below(fl, "Layout"):
                for mi in below(lay, "MapItem"):
                    line = mi.get("LineID")
                    layout.append((delivered(root), rep, lay.get("Type"), int(dec(line)) if line not in (None, "") else None,
                                   mi.get("COA"), mi.get("STDLineID")))
        for fs in below(root, "FinancialStatements"):
            for per in below(fs, "Period"):
                for pfs in below(per, "PeriodFilings"):
                    for pf in below(pfs, "PeriodFiling"):
                        for st in below(pf, "Statement"):
                            for fv in below(st, "FV"):
                                amount = text(fv)
                                values.append((rep, st.get("Type"), fv.get("LineID"),
                                               float(amount) if amount else None))
    layout = newest_lines(layout)
    out = []
    for v in values:
        line = int(v[2]) if v[2] is not None and v[2].lstrip("+-").isdigit() else None
        for lay in layout:
            if None not in (v[0], v[1], line) and (v[0], v[1], line) == lay[:3]:
                out.append(v + (lay[3], lay[4]))
    return out


def major_customers(rows):
    """(RepNo, FiscalYear, Source, Name, Percent) per distinct document text."""
    out = []
    for raw in dict.fromkeys(x for _f, x in rows):
        try:
            root = ET.fromstring(raw)
        except ET.ParseError:
            continue
        if not below(root, "CoID"):
            continue
        rep = max((text(c) for c in below(root, "CoID") if c.get("Type") == "RepNo"), default=None)
        for fp in below(root, "FiscalPeriod"):
            for fh in below(fp, "FPHeader"):
                for _cd in below(fp, "CustomerDetails"):
                    for con in below(fp, "CustomerOrderNumber"):
                        pct = con.get("Percent")
                        out.append((rep, fp.get("FiscalYear"), at(fh, "Source"), con.get("Name"),
                                    float(pct) if pct else None))
    return out


def issues(rows):
    """(RepNo, IssueID, IssueType, IssueOrder, SharesIssued, InstrumentPermID, QuotePermID) rows."""
    parsed = docs(rows)
    xrefs = {}
    for _f, root in parsed:
        for ii in below(root, "IssueInformation"):
            for iss in below(ii, "Issue"):
                key = (at(root, "RepNo"), at(root, "OrganizationPermID"), iss.get("ID"), iss.get("Type"),
                       iss.get("Order"))
                for x in below(iss, "IssueXref"):
                    slot = xrefs.setdefault(key, {})
                    t, v = x.get("Type"), text(x)
                    if t in ("InstrumentPermID", "QuotePermID") and (slot.get(t) is None or v > slot[t]):
                        slot[t] = v
    out = []
    for _f, root in parsed:
        for ii in below(root, "IssueInformation"):
            for iss in below(ii, "Issue"):
                key = (at(root, "RepNo"), at(root, "OrganizationPermID"), iss.get("ID"), iss.get("Type"),
                       iss.get("Order"))
                if None in key or key not in xrefs:
                    continue
                for det in below(iss, "IssueDetails"):
                    out.append((key[0], key[2], key[3], key[4], dec(det.get("ShsIssued")),
                                xrefs[key].get("InstrumentPermID"), xrefs[key].get("QuotePermID")))
    return out


def statement_amounts(rows):
    """{(RepNo, feed, PeriodEndDate, StatementType, COA): {StatementDate: max amount}} over FV rows."""
    groups = {}
    for (f, feed), root in [((f, fd), r) for (f, fd, x) in rows for r in _one(x)]:
        rep = at(root, "RepNo")
        for fs in below(root, "FinancialStatements"):
            for per in below(fs, "Period"):
                for pfs in below(per, "PeriodFilings"):
                    for pf in below(pfs, "PeriodFiling"):
                        for st in below(pf, "Statement"):
                            sdate = st.get("StatementDate") or None
                            for fv in below(st, "FV"):
                                amount = float(text(fv)) if text(fv) else None
                                key = (rep, feed, per.get("PeriodEndDate"), st.get("Type"), fv.get("COA"))
                                slot = groups.setdefault(key, {})
                                old = slot.get(sdate, "unset")
                                if old == "unset" or (amount is not None and (old is None or amount > old)):
                                    slot[sdate] = amount
    return groups


def _one(xml):
    try:
        return [ET.fromstring(xml)]
    except ET.ParseError:
        return []


def merged_names(rows, officers_of, head_of, types):
    """Rows keyed by head_of(root, officer) with the greatest Info text per type, merged on the key."""
    groups = {}
    for _f, root in docs(rows):
        for off, scope in officers_of(root):
            infos = below(scope, "Info")
            if not infos:
                continue
            slot = groups.setdefault(head_of(root, off, scope), {t: None for t in types})
            for i in infos:
                t, v = i.get("Type"), text(i)
                if t in slot and (slot[t] is None or v > slot[t]):
                    slot[t] = v
    return [k + tuple(v[t] for t in types) for k, v in groups.items()]


def gi_officer_names(rows):
    types = ["LastName", "FirstName", "Suffix", "Prefix", "PreferredName", "Middle/Initial", "Sex", "Age"]

    def officers(root):
        return [(o, o) for ois in below(root, "OfficersInfo") for o in below(ois, "Officer")]

    def head(root, off, _scope):
        return (at(root, "RepNo"), at(root, "Production/@Date"), off.get("ID"), off.get("OfficerPermID"),
                at(off, "Submission/@Type"), at(off, "Submission/@Year"))
    return merged_names(rows, officers, head, types)


def od_persons(rows):
    types = ["Prefix", "FirstName", "Middle/Initial", "LastName", "Suffix", "PreferredName", "Age", "Sex"]

    def officers(root):
        return [(o, pi) for lst in root for o in lst if o.tag == "Officer" for pi in below(o, "PersonInformation")]

    def head(root, off, pi):
        return (at(root, "RepNo"), at(root, "Production/@Date"), off.get("OfficerPermID"), at(off, "Person/@ID"),
                at(pi, "LastModified/@Date"), at(pi, "Name/Birth/@Year"))
    return merged_names(rows, officers, head, types)


def unmapped(rows, family):
    """Counter of (family, feed, RepNo, StatementType, account) over values without a layout line."""
    layout, values = set(), []
    for _f, feed, xml in rows:
        for root in _one(xml):
            rep = at(root, "RepNo")
            fl = child(child(root, "FinancialInformation"), "FinancialsLayout")
            if fl is not None:
                for lay in below(fl, "Layout"):
                    for mi in below(lay, "MapItem"):
                        if family == "std":
                            layout.add((feed, rep, lay.get("Type"), mi.get("COA")))
                        else:
                            line = mi.get("LineID")
                            layout.add((feed, rep, lay.get("Type"), int(dec(line)) if line not in (None, "") else None))
            for fs in below(root, "FinancialStatements"):
                for per in below(fs, "Period"):
                    for pfs in below(per, "PeriodFilings"):
                        for pf in below(pfs, "PeriodFiling"):
                            for st in below(pf, "Statement"):
                                for fv in below(st, "FV"):
                                    account = fv.get("COA") if family == "std" else fv.get("LineID")
                                    values.append((feed, rep, st.get("Type"), account))
    out = Counter()
    for feed, rep, stype, account in values:
        if family == "std":
            key = (feed, rep, stype, account)
        else:
            line = int(account) if account is not None and account.lstrip("+-").isdigit() else None
            key = (feed, rep, stype, line)
        if None in key or key not in layout:
            out[(family, feed, rep, stype, account)] += 1
    return out


def top_officers(root):
    return [o for lst in root for o in lst if o.tag == "Officer"]


def od_contacts(rows):
    out = []
    for _f, root in docs(rows):
        for off in top_officers(root):
            for ci in below(off, "ContactInformation"):
                for pn in below(ci, "PhoneNumbers"):
                    out.append((at(root, "RepNo"), off.get("OfficerPermID"), at(ci, "EMail"), at(ci, "Website"),
                                at(pn, "Phone/@Type"), at(pn, "Phone/Number")))
    return out


def od_submissions(rows):
    out = []
    for _f, root in docs(rows):
        for off in top_officers(root):
            for sub in [c for c in off if c.tag == "Submission"]:
                out.append((at(root, "RepNo"), off.get("OfficerPermID"), sub.get("Type"), sub.get("Day"),
                            sub.get("Month"), sub.get("Year")))
    return out


def od_titles(rows):
    out = []
    for _f, root in docs(rows):
        for off in top_officers(root):
            for pos in below(off, "PositionInformation"):
                for tts in below(pos, "Titles"):
                    for des in below(tts, "Designation"):
                        for ttl in below(des, "Title"):
                            out.append((at(root, "RepNo"), off.get("OfficerPermID"), at(des, "Start/@Year"),
                                        at(des, "LongTitle"), ttl.get("ID"), text(ttl)))
    return out


def chain(scope, tags):
    """Tuples of elements, one per level, following descendant searches for ``tags`` in turn."""
    if not tags:
        return [()]
    out = []
    for e in below(scope, tags[0]):
        out += [(e,) + rest for rest in chain(e, tags[1:])]
    return out


def simple_shred(rows, start, tags, columns):
    """Rows of (RepNo, values...) for a chain below each start element; columns are (level, path)."""
    out = []
    for _f, root in docs(rows):
        for first in start(root):
            for levels in chain(first, tags):
                elems = (first,) + levels
                out.append((at(root, "RepNo"),) + tuple(at(elems[lv], path) if path else text(elems[lv])
                                                        for lv, path in columns))
    return out
