"""Publish the film catalog, filmographies and film text mirror as a single release."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reelmart.maintenance import film_text
from reelmart.model.shop import FILM_TEXT
from reelmart.operators.parallel import run_concurrently
from reelmart.operators.rowsets import union_all
from reelmart.reports import listings
from reelmart.sources.releases import Draft, Release
from reelmart.sources.shop import Shop


def publish_catalog(
    shop: Shop, target_dir: str | None = None, case_blind: bool = False
) -> Release:
    """Publish the three catalog datasets, replacing any previous versions.

    With `case_blind`, comparisons ignore case and accents, as in the source database's collation.
    """
    draft = Draft(shop.spark, target_dir)

    def write_mirror() -> None:
        film_text.initialize_mirror(draft, shop.films)
        film_text.apply_changes(draft, shop.film_changes, case_blind=case_blind)
        draft.compact(FILM_TEXT.name)

    run_concurrently(
        shop.spark,
        lambda: draft.write(
            "film_list", listings.film_list(shop, case_blind=case_blind)
        ),
        lambda: draft.write("actor_info", listings.actor_info(shop, case_blind)),
        write_mirror,
    )
    return draft.publish()


def catalog_rows(release: Release) -> DataFrame:
    """Union the three published datasets as `product`, `row_id`, `label` and `content`."""
    null_label = lit(None).cast("string")
    datasets = {
        "film_list": release["film_list"].select("fid", "category", "actors"),
        "actor_info": release["actor_info"].select("actor_id", null_label, "film_info"),
        "sync_film_text": film_text.read_mirror(release),
    }
    return union_all(
        df.select(lit(name), "*").toDF("product", "row_id", "label", "content")
        for name, df in datasets.items()
    )
