"""Spreadsheet intake: normalize, validate, de-duplicate and import bin records.

An upload is a list of records (bin number, category, purpose, location,
zone, event) numbered from 2 in file order. Uploads apply one after
another in order of arrival time, then upload id; each sees the bins,
categories and events created by the earlier ones. Within an upload the
records apply in row order and the first failing rule decides a record's
outcome: missing, exists, purpose, location, zone, else created.

The import is computed for all uploads at once, without a loop over
uploads or records:

* Whether a record passes missing, purpose, location and zone depends on
  that record alone ("valid").
* A number is created by the first valid record (in global import order)
  that carries it, unless it is stored; every later record carrying it,
  and every record whose number is stored, gets ``exists``.
* A blank number takes the largest numeric bin number known before its
  upload, plus one. With ``S`` the stored maximum, ``b_u`` = 1 when upload
  ``u`` has a valid blank record, ``X_u`` the largest numeric explicit
  number it creates and ``C_u`` = sum of ``b`` over earlier uploads, the
  maximum before upload ``u`` is ``C_u + max(S, max over v < u of
  (X_v - C_(v+1)))``: two prefix scans over the per-upload table.
* New categories come from records that pass missing and exists (even
  if then rejected), new events from created records; both take ids in
  order of first appearance.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from binledger.functions.text import (
    ACTIVE,
    WAREHOUSE,
    ZONES,
    clean_text,
    fold,
    ledger_note,
    numeric_bin_value,
    pad_bin_number,
)
from binledger.operators.ordered import assign_dense_ids, exclusive_prefix
from binledger.plans.commands import maxima
from binledger.plans.reports import next_bin_text
from binledger.session import materialize
from binledger.sources.tables import Inventory

FIELDS = ("bin_number", "category", "storage_purpose", "location", "warehouse_zone", "event")

MESSAGES = {
    "missing": "missing category, purpose, or location.",
    "zone": "Warehouse bins require zone A, B, C, D, or E.",
}


@dataclass(frozen=True)
class ImportResult:
    """Outcome of importing uploads: new tables, per-record outcomes and new dimension rows."""

    inventory: Inventory
    outcomes: DataFrame
    new_categories: DataFrame
    new_events: DataFrame
    new_lots: DataFrame
    new_ledger_rows: DataFrame
    added_categories: DataFrame
    added_events: DataFrame


def upload_records(upload_rows: DataFrame) -> DataFrame:
    """Records of the ``upload_rows`` table, one per (upload_id, row_number).

    Rows repeated exactly (delivered twice) count once.
    """
    return delivered_records(upload_rows.dropDuplicates(["upload_id", "row_number"]))


def delivered_records(upload_rows: DataFrame) -> DataFrame:
    """Records of the ``upload_rows`` table as delivered, repeated rows included."""
    return upload_rows.select("upload_id", F.col("uploaded_at").alias("upload_time"), "row_number", *FIELDS)


def file_records(records: DataFrame, files: DataFrame) -> DataFrame:
    """Records parsed from received files, as uploads ordered by arrival time."""
    times = files.select(F.col("file_id").alias("upload_id"), F.col("received_at").alias("upload_time"))
    return records.withColumnRenamed("file_id", "upload_id").join(times, "upload_id").select(
        "upload_id", "upload_time", "row_number", *FIELDS
    )


def normalize_records(records: DataFrame) -> DataFrame:
    """NULL as '', Unicode white space stripped, bin numbers padded, zones upper-cased."""
    return records.withColumns(
        {
            "bin_number": pad_bin_number(clean_text("bin_number")),
            "category": clean_text("category"),
            "storage_purpose": clean_text("storage_purpose"),
            "location": clean_text("location"),
            "warehouse_zone": F.upper(clean_text("warehouse_zone")),
            "event": clean_text("event"),
        }
    )


def folded_lookup(dim: DataFrame, id_col: str, name_col: str, prefix: str) -> DataFrame:
    """One row per case-folded name: the lowest id and its stored spelling."""
    return dim.groupBy(fold(name_col).alias(f"{prefix}_key")).agg(
        F.min_by(F.struct(F.col(id_col).alias("id"), F.col(name_col).alias("name")), F.col(id_col)).alias(
            f"{prefix}_hit"
        )
    )


def resolve_names(records: DataFrame, purposes: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the stored purpose and location (id and spelling) each record names, ignoring case."""
    pur = folded_lookup(purposes, "storage_purpose_id", "purpose_name", "_p")
    loc = folded_lookup(locations, "location_id", "location_name", "_l")
    r = records.join(
        pur, (fold("storage_purpose") == pur["_p_key"]) & (F.col("storage_purpose") != ""), "left"
    ).join(loc, (fold("location") == loc["_l_key"]) & (F.col("location") != ""), "left")
    return r.withColumns(
        {
            "storage_purpose_id": F.col("_p_hit.id"),
            "purpose_name": F.col("_p_hit.name"),
            "location_id": F.col("_l_hit.id"),
            "location_name": F.col("_l_hit.name"),
        }
    ).drop("_p_key", "_p_hit", "_l_key", "_l_hit")


def local_reason(records: DataFrame) -> DataFrame:
    """Add ``reason``: the first failing rule that needs no other record or stored bin."""
    missing = (F.col("category") == "") | (F.col("storage_purpose") == "") | (F.col("location") == "")
    reason = (
        F.when(missing, F.lit("missing"))
        .when(F.col("storage_purpose_id").isNull(), F.lit("purpose"))
        .when(F.col("location_id").isNull(), F.lit("location"))
        .when(
            (F.col("location_name") == WAREHOUSE) & ~F.col("warehouse_zone").isin(*ZONES),
            F.lit("zone"),
        )
    )
    return records.withColumn("reason", reason)


def validate_records(records: DataFrame, purposes: DataFrame, locations: DataFrame) -> DataFrame:
    return local_reason(resolve_names(normalize_records(records), purposes, locations))


def _message(outcome: F.Column) -> F.Column:
    text = (
        F.when(outcome == "missing", F.lit(MESSAGES["missing"]))
        .when(outcome == "exists", F.concat(F.lit("bin "), F.col("bin_number"), F.lit(" already exists.")))
        .when(
            outcome == "purpose",
            F.concat(F.lit("purpose '"), F.col("unknown_name"), F.lit("' was not found.")),
        )
        .when(
            outcome == "location",
            F.concat(F.lit("location '"), F.col("unknown_name"), F.lit("' was not found.")),
        )
        .when(outcome == "zone", F.lit(MESSAGES["zone"]))
    )
    return F.when(
        outcome != "created", F.concat(F.lit("Row "), F.col("row_number").cast("string"), F.lit(": "), text)
    )


#: Fields that only records creating a bin, category or event need.
_CREATING = ("upload_time", "category", "event", "storage_purpose_id", "location_id", "warehouse_zone")

#: Size of the bitmap of repeated records: 4 MB.
_PLACE_BITS = 2**25


def _order() -> F.Column:
    """Place of a record in the import. ``upload_seq`` orders uploads: it holds their arrival time and id."""
    return F.struct("upload_seq", "row_number")


def _import_fields(validated: DataFrame) -> DataFrame:
    """What the import needs of checked records: ids instead of found names, and no text that cannot matter any more."""
    reason = F.col("reason")
    unknown = F.when(reason == "purpose", F.col("storage_purpose")).when(reason == "location", F.col("location"))
    return validated.select(
        F.monotonically_increasing_id().alias("_id"),
        "upload_seq",
        "upload_time",
        "row_number",
        "bin_number",
        F.when(reason.isNull() | (reason != "missing"), F.col("category")).alias("category"),
        F.when(reason.isNull(), F.col("event")).alias("event"),
        F.when(reason.isNull(), F.col("storage_purpose_id")).alias("storage_purpose_id"),
        F.when(reason.isNull(), F.col("location_id")).alias("location_id"),
        F.when(reason.isNull() & (F.col("location_name") == WAREHOUSE), F.col("warehouse_zone")).alias("warehouse_zone"),
        unknown.alias("unknown_name"),
        "reason",
    )


def _claim() -> F.Column:
    """Place of a record that claims a number, with the record's id."""
    return F.struct("upload_seq", "row_number", "_id")


def _with_upload_order(records: DataFrame, uploads: DataFrame) -> DataFrame:
    """Add ``upload_seq``. ``uploads`` has the first time of those uploads whose records show different times."""
    times = uploads.select(F.col("upload_id").alias("_uid"), F.col("upload_time").alias("_time"))
    time = F.when(F.col("_uid").isNull(), F.col("upload_time")).otherwise(F.col("_time"))
    seq = F.struct(time.alias("upload_time"), "upload_id")
    return records.join(times, F.col("upload_id") == F.col("_uid"), "left").withColumn("upload_seq", seq).drop("_uid", "_time")


def _first_claims(claims: DataFrame) -> DataFrame:
    """One row per bin number: its first record and whether it is stored."""
    return claims.groupBy("bin_number").agg(F.min("_first").alias("_first"), F.max("_stored").alias("_stored"))


def _repeated(records: DataFrame) -> DataFrame:
    """Place of every record that came more than once."""
    places = records.groupBy("upload_seq", "row_number").agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
    return places.select(F.col("upload_seq").alias("_seq"), F.col("row_number").alias("_row"))


def _place_bit() -> F.Column:
    """Bit that stands for a record's place in a bitmap of :data:`_PLACE_BITS` bits."""
    return F.pmod(F.xxhash64("upload_seq", "row_number"), F.lit(_PLACE_BITS))


def _once(records: DataFrame, repeated: DataFrame) -> DataFrame:
    """``records`` with one row for each place. Only those that may be in ``repeated`` are compared with each other.

    A bitmap of the repeated places, a few MB however many there are, goes to all records. A join with the places themselves would
    deal out every record again once there are too many places to broadcast.
    """
    places = repeated.select(F.col("_seq").alias("upload_seq"), F.col("_row").alias("row_number"))
    marked = _marked(records, places, _place_bit(), "_found")
    # Of equal places the least row stays, so that every use of the result has the same one.
    copies = marked.where("_found").groupBy("upload_seq", "row_number").agg(F.min(F.struct(*records.columns)).alias("_copy"))
    return marked.where(~F.col("_found")).select(records.columns).unionByName(copies.select("_copy.*"))


def _marked(records: DataFrame, chosen: DataFrame, number: F.Column, flag: str) -> DataFrame:
    """Add ``flag``: whether ``chosen`` has a row with the same ``number``.

    The chosen numbers go to all records as bitmaps, one bit for each number in their range, so no record moves.
    """
    bucket, bit = F.bitmap_bucket_number(number), F.bitmap_bit_position(number)
    # Dealt out before bitmaps are made: else every task would make a bitmap of each bucket.
    dealt = chosen.select(bucket.alias("_bucket"), bit.alias("_bit")).repartition("_bucket")
    bitmaps = dealt.groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return records.join(F.broadcast(bitmaps), bucket == F.col("_bucket"), "left").withColumn(flag, found).drop("_bucket", "_bits")


def _checkpoint(df: DataFrame, name: str) -> DataFrame:
    """Materialize once in the cluster's checkpoint folder and cut the lineage."""
    return materialize(df, f"import-{name}")


def import_uploads(
    inv: Inventory,
    records: DataFrame,
    materialize_stages: bool = True,
    ledger_start: int | None = None,
    blank_bins: str = "single",
) -> ImportResult:
    """Import every upload of ``records`` in arrival order.

    ``records`` has ``upload_id``, ``upload_time``, ``row_number`` and the six
    raw fields; rows repeated exactly count once. New transaction ids continue
    above ``ledger_start`` (default: the stored maximum).

    ``blank_bins`` decides the numbers of records with a blank bin number:
    "single" gives every blank record of an upload the same number (the
    largest numeric number known before the upload, plus one), so at most one
    of them is created; "sequence" numbers the valid blank records of an upload
    one after another above both that maximum and the file's own largest
    number, so each is created, and leaves invalid blank records without a
    number.
    """
    maxima = stored_maxima(inv)

    # Uploads apply in order of arrival time and id. Records carry both, so they need not meet their upload for it.
    time = F.col("upload_time")
    records = records.where(F.col("upload_id").isNotNull())
    uploads = records.groupBy("upload_id").agg(
        F.min(time).alias("upload_time"), ((F.min(time) != F.max(time)) | (F.count(time) != F.count(F.lit(1)))).alias("_differ")
    )
    if materialize_stages:
        uploads = _checkpoint(uploads, "arrivals")
    differing = uploads.where("_differ")
    if materialize_stages:
        differing = _checkpoint(differing, "differing-times")
    uploads = uploads.select(F.struct("upload_time", "upload_id").alias("upload_seq"))
    r = _import_fields(validate_records(_with_upload_order(records, differing), inv.purposes, inv.locations))
    # The checked records feed several aggregates below: materialize them once.
    if materialize_stages:
        r = _checkpoint(r, "records")
    # Repeated records are found by their places, so that the others need not move through the cluster for it.
    repeated = _repeated(r)
    if materialize_stages:
        repeated = _checkpoint(repeated, "repeated")
    valid, blank = F.col("reason").isNull(), F.col("bin_number") == ""
    # One row per number that is stored or that valid records carry, with the first such record unless it is stored.
    claims = r.where(valid & ~blank).select("bin_number", _claim().alias("_first"), F.lit(False).alias("_stored"))
    stored_bins = inv.lots.select("bin_number", F.lit(None).cast(claims.schema["_first"].dataType).alias("_first"), F.lit(True).alias("_stored"))
    numbers = _first_claims(claims.unionByName(stored_bins)).withColumn("_first", F.when(~F.col("_stored"), F.col("_first")))
    if materialize_stages:
        numbers = _checkpoint(numbers, "numbers")
    delivered, r = r, _once(r, repeated)
    # Largest numeric explicit number each upload creates, ignoring blanks.
    x_per_upload = numbers.where(F.col("_first").isNotNull()).groupBy(F.col("_first.upload_seq").alias("upload_seq")).agg(
        F.max(numeric_bin_value("bin_number")).alias("_x")
    )
    valid_blank = valid & blank
    # Repeated records change only how many blank ones there are, which "single" mode does not use.
    blanks_per_upload = (delivered if blank_bins == "single" else r).groupBy("upload_seq").agg(
        F.count_if(valid_blank).alias("_nb"),
        F.min(F.when(valid_blank, F.struct("row_number", "_id"))).alias("_first_blank"),
        F.max(F.when(F.col("bin_number") != "", numeric_bin_value("bin_number"))).alias("_f"),
    )
    stored_max = maxima["bin"]
    per_upload = (
        uploads.join(x_per_upload, "upload_seq", "left")
        .join(blanks_per_upload, "upload_seq", "left")
        .withColumn("_nb", F.coalesce(F.col("_nb"), F.lit(0)).cast("long"))
    )
    # The maximum after upload u is max(M_u + a_u, c_u): in "single" mode a valid
    # blank record creates M_u + 1; in "sequence" mode the valid blanks take
    # max(M_u, F_u) + 1 .. + n_u, F_u being the file's largest explicit number.
    if blank_bins == "single":
        per_upload = per_upload.withColumns(
            {"_a": (F.col("_nb") > 0).cast("long"), "_c": F.col("_x")}
        )
    elif blank_bins == "sequence":
        per_upload = per_upload.withColumns(
            {
                "_a": F.col("_nb"),
                "_c": F.when(
                    F.col("_nb") > 0, F.greatest(F.col("_f") + F.col("_nb"), F.col("_x"))
                ).otherwise(F.col("_x")),
            }
        )
    else:
        raise ValueError(f"blank_bins must be 'single' or 'sequence', not {blank_bins!r}")
    if materialize_stages:
        per_upload = _checkpoint(per_upload, "uploads")
    per_upload = exclusive_prefix(per_upload, ["upload_seq"], "_a", "_c_before", "sum")
    per_upload = per_upload.withColumn("_y", F.col("_c") - (F.col("_c_before") + F.col("_a")))
    per_upload = exclusive_prefix(per_upload, ["upload_seq"], "_y", "_y_before", "max")
    dec = "decimal(20,0)"
    max_before = F.col("_c_before").cast(dec) + F.greatest(
        F.lit(stored_max).cast(dec),
        F.coalesce(F.col("_y_before").cast(dec), F.lit(stored_max).cast(dec)),
    )
    # Only blank records get another number, so only they are joined with their upload.
    blank_rows = r.where(blank)
    if blank_bins == "single":
        blank_numbers = per_upload.select("upload_seq", "_first_blank", next_bin_text(max_before).alias("_blank_bin"))
        blank_claims = blank_numbers.where(F.col("_first_blank").isNotNull()).select("upload_seq", "_first_blank.*", "_blank_bin")
        blank_rows = blank_rows.join(blank_numbers.drop("_first_blank"), "upload_seq")
    else:
        base = F.greatest(max_before, F.coalesce(F.col("_f").cast(dec), max_before))
        bases = per_upload.select("upload_seq", base.alias("_base"), F.col("_c_before").alias("_skip"))
        # The k-th valid blank of an upload (k = global rank among valid blanks
        # minus those of earlier uploads) gets base + k; next_bin_text adds the 1.
        ranked = assign_dense_ids(
            r.where(valid_blank).select("upload_seq", "row_number", "_id"), ["upload_seq", "row_number"], "_g", 0
        )
        blank_claims = ranked.join(bases, "upload_seq").select(
            "upload_seq",
            "row_number",
            "_id",
            next_bin_text(F.col("_base") + (F.col("_g") - F.col("_skip") - 1).cast(dec)).alias("_blank_bin"),
        )
        blank_rows = blank_rows.join(blank_claims.select("_id", "_blank_bin"), "_id", "left")
    blank_rows = blank_rows.withColumns(
        {"bin_number": F.coalesce(F.col("_blank_bin"), F.col("bin_number")), "_blank": F.lit(True)}
    ).drop("_blank_bin")

    # First valid record per final number creates it. A blank record's number is new, so it is not looked up among stored ones.
    blank_claims = blank_claims.select(F.col("_blank_bin").alias("bin_number"), _claim().alias("_first"), F.lit(False).alias("_stored"))
    winners = _first_claims(numbers.unionByName(blank_claims)).withColumnRenamed("bin_number", "_wbin")
    if materialize_stages:
        winners = _checkpoint(winners, "winners")
    r = r.where(~blank).withColumn("_blank", F.lit(False)).unionByName(blank_rows)
    # A valid record creates its number or finds it taken, which the winners tell. Only records that break another rule look
    # their number up. Both results go back to the records as one bit each, so that records do not move with all their fields.
    broken = r.where(~valid & (F.col("reason") != "missing")).select("_id", "upload_seq", "row_number", "bin_number", "_blank")
    taken = (F.col("_stored") & ~F.col("_blank")) | (F.col("_first") < _claim())
    late = broken.join(winners, F.col("bin_number") == F.col("_wbin")).where(taken).select("_id")
    first = winners.where(F.col("_first").isNotNull()).select("_first._id")
    r = _marked(r, first.unionByName(late), F.col("_id"), "_told")
    outcome = (
        F.when(F.col("reason") == "missing", F.lit("missing"))
        .when(valid, F.when(F.col("_told"), F.lit("created")).otherwise(F.lit("exists")))
        .otherwise(F.when(F.col("_told"), F.lit("exists")).otherwise(F.col("reason")))
    )
    decided = r.withColumn("outcome", outcome).drop("_id", "_told", "_blank", "reason")
    # Records that create nothing keep only what their outcome shows.
    used = {c: F.when(~F.col("outcome").isin("missing", "exists"), F.col(c)) for c in _CREATING}
    decided = decided.withColumns(used)
    if materialize_stages:
        decided = _checkpoint(decided, "decided")

    new_categories, category_ids = _new_categories(inv, decided, maxima["category"])
    new_events, event_ids = _new_events(inv, decided, maxima["event"])

    created = (
        decided.where(F.col("outcome") == "created")
        .join(category_ids, fold("category") == F.col("_ckey"), "left")
        .join(event_ids, F.col("event") == F.col("_ename"), "left")
        .select(
            "upload_seq", "row_number", "upload_time", "bin_number", "_cid", "storage_purpose_id", "location_id", "warehouse_zone", "_eid"
        )
    )
    if ledger_start is None:
        ledger_start = maxima["transaction"]
    # Lots and their 'add' rows take ids in the same order, so one rank serves both.
    created = assign_dense_ids(created, ["upload_seq", "row_number"], "_rank", 0).withColumns(
        {
            "inventory_lot_id": F.lit(maxima["lot"]).cast("long") + F.col("_rank"),
            "transaction_id": F.lit(ledger_start).cast("long") + F.col("_rank"),
        }
    )
    new_lots = created.select(
        "inventory_lot_id",
        "bin_number",
        F.col("_cid").alias("category_id"),
        "storage_purpose_id",
        F.col("location_id").alias("current_location_id"),
        "warehouse_zone",
        F.col("_eid").alias("event_id"),
        F.lit(1).cast("int").alias("quantity_on_hand"),
        F.lit(ACTIVE).alias("status"),
        F.col("upload_time").alias("date_added"),
        F.col("upload_time").alias("updated_at"),
    )
    new_ledger = created.select(
        "transaction_id",
        "inventory_lot_id",
        F.lit("add").alias("transaction_type"),
        F.lit(1).cast("int").alias("quantity"),
        F.lit(None).cast("long").alias("from_location_id"),
        F.col("location_id").alias("to_location_id"),
        F.col("_eid").alias("event_id"),
        ledger_note("csv", F.col("bin_number")).alias("reason_note"),
        F.col("upload_time").alias("transaction_datetime"),
    )
    outcomes = decided.select("upload_seq.upload_id", "row_number", "bin_number", "outcome", _message(F.col("outcome")).alias("message"))
    added_categories = new_categories.select(
        "category_id",
        "category_name",
        F.lit(None).cast("string").alias("department"),
        F.lit(True).alias("is_active"),
        F.col("created_at"),
    )
    added_events = new_events.select(
        "event_id",
        "event_name",
        F.lit(None).cast("date").alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(None).cast("string").alias("notes"),
        F.lit(True).alias("is_active"),
        F.col("created_at"),
    )
    new_inv = inv.replace(
        categories=inv.categories.unionByName(added_categories),
        events=inv.events.unionByName(added_events),
        lots=inv.lots.unionByName(new_lots),
        ledger=inv.ledger.unionByName(new_ledger),
    )
    return ImportResult(
        inventory=new_inv,
        outcomes=outcomes,
        new_categories=new_categories.drop("created_at"),
        new_events=new_events.drop("created_at"),
        new_lots=new_lots,
        new_ledger_rows=new_ledger,
        added_categories=added_categories,
        added_events=added_events,
    )


def stored_maxima(inv: Inventory) -> dict[str, int]:
    """Largest stored ids and numeric bin number, fetched in one job (0 when empty)."""
    return maxima(
        {
            "lot": (inv.lots, "inventory_lot_id"),
            "bin": (inv.lots, numeric_bin_value("bin_number")),
            "transaction": (inv.ledger, "transaction_id"),
            "category": (inv.categories, "category_id"),
            "event": (inv.events, "event_id"),
        }
    )


def _new_categories(inv: Inventory, decided: DataFrame, start: int) -> tuple[DataFrame, DataFrame]:
    """Categories created by records passing missing and exists, and the id of every folded name."""
    stored = folded_lookup(inv.categories, "category_id", "category_name", "_s")
    named = decided.where(~F.col("outcome").isin("missing", "exists")).withColumn("_key", fold("category"))
    first = named.groupBy("_key").agg(
        F.min_by(F.struct("category", "upload_time"), _order()).alias("_f"), F.min(_order()).alias("_first")
    )
    fresh = first.join(stored, first["_key"] == stored["_s_key"], "left_anti").select(
        "_key",
        "_first",
        F.col("_f.category").alias("category_name"),
        F.col("_first.upload_seq.upload_id").alias("first_upload_id"),
        F.col("_first.row_number").alias("first_row_number"),
        F.col("_f.upload_time").alias("created_at"),
    )
    fresh = assign_dense_ids(fresh, ["_first"], "category_id", start)
    new_rows = fresh.select("category_id", "category_name", "first_upload_id", "first_row_number", "created_at")
    ids = stored.select(F.col("_s_key").alias("_ckey"), F.col("_s_hit.id").alias("_cid")).unionByName(
        fresh.select(F.col("_key").alias("_ckey"), F.col("category_id").alias("_cid"))
    )
    return new_rows, ids


def _new_events(inv: Inventory, decided: DataFrame, start: int) -> tuple[DataFrame, DataFrame]:
    """Events created by created records naming an unknown event (case-sensitive)."""
    stored = inv.events.groupBy(F.col("event_name").alias("_sname")).agg(F.min("event_id").alias("_sid"))
    named = decided.where((F.col("outcome") == "created") & (F.col("event") != ""))
    first = named.groupBy("event").agg(F.min_by("upload_time", _order()).alias("created_at"), F.min(_order()).alias("_first"))
    fresh = first.join(stored, first["event"] == stored["_sname"], "left_anti").select(
        F.col("event").alias("event_name"),
        "_first",
        F.col("_first.upload_seq.upload_id").alias("first_upload_id"),
        F.col("_first.row_number").alias("first_row_number"),
        "created_at",
    )
    fresh = assign_dense_ids(fresh, ["_first"], "event_id", start)
    new_rows = fresh.select("event_id", "event_name", "first_upload_id", "first_row_number", "created_at")
    ids = stored.select(F.col("_sname").alias("_ename"), F.col("_sid").alias("_eid")).unionByName(
        fresh.select(F.col("event_name").alias("_ename"), F.col("event_id").alias("_eid"))
    )
    return new_rows, ids


def import_summary(outcomes: DataFrame, key: str = "upload_id") -> DataFrame:
    """Created and skipped records per upload."""
    return outcomes.groupBy(key).agg(
        F.count_if(F.col("outcome") == "created").cast("long").alias("created_count"),
        F.count_if(F.col("outcome") != "created").cast("long").alias("skipped_count"),
    )


def file_report(files: DataFrame, outcomes: DataFrame, rejected: DataFrame) -> DataFrame:
    """For every received file: rejected with a reason, or imported with its numbers of created and skipped records."""
    counts = import_summary(outcomes).withColumnRenamed("upload_id", "file_id")
    report = files.select("file_id", "file_name").join(rejected.select("file_id", "reason"), "file_id", "left").join(counts, "file_id", "left")
    return report.select(
        "file_id", "file_name", F.when(F.col("reason").isNull(), F.lit("imported")).otherwise(F.lit("rejected")).alias("outcome"),
        F.col("reason").alias("message"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("created_count", "skipped_count")],
    )


def rejection_reason_counts(outcomes: DataFrame, key: str = "upload_id") -> DataFrame:
    return outcomes.groupBy(key, "outcome").agg(F.count(F.lit(1)).cast("long").alias("records"))


def first_rejections(outcomes: DataFrame, limit: int = 50, key: str = "upload_id") -> DataFrame:
    """The first ``limit`` rejection messages of every upload, in row order.

    A per-upload top-k: rows are ranked within (upload, row-number range) and
    at most ``limit`` candidates per range survive before the final per-upload
    ranking, so a huge upload never sorts all its rejections in one task.
    """
    rejected = outcomes.where(F.col("outcome") != "created").select(key, "row_number", "message")
    span = F.floor(F.col("row_number") / F.lit(65536))
    w1 = Window.partitionBy(key, span).orderBy("row_number")
    candidates = rejected.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= limit).drop("_r")
    w2 = Window.partitionBy(key).orderBy("row_number")
    return (
        candidates.withColumn("position", F.row_number().over(w2).cast("int"))
        .where(F.col("position") <= limit)
        .select(key, "row_number", "message", "position")
    )
