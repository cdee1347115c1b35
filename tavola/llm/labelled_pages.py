"""Made-up web pages on which the page model is trained.

``data-main`` tells whether an element and what is inside it belongs to the main text.
"""

LABELLED_PAGES = [
    """<body><header class="site-header"><a href="/">Daily Post</a></header>
    <nav class="menu"><ul><li><a href="/n">News</a></li><li><a href="/s">Sport</a></li><li><a href="/c">Culture</a></li></ul></nav>
    <div class="cookie-notice"><p>We use cookies to improve this site.</p><button>Accept</button></div>
    <main data-main="1"><article><h1>River floods the old town</h1><p>After three days of rain the river left its bed on Monday morning.</p>
    <p>Shops along the quay stayed closed.</p><h2>Help arrives</h2><p>Firefighters from four counties pumped water out of cellars until late at night, and volunteers filled bags with sand.</p>
    <div class="share" data-main="0"><a href="/f">Share</a> <a href="/t">Post</a></div></article></main>
    <aside class="sidebar"><h3>Most read</h3><ul><li><a href="/1">Bridge reopens</a></li><li><a href="/2">Mayor resigns</a></li></ul></aside>
    <section class="comments" id="comments"><h3>Comments</h3><div class="comment"><p>Stay safe everyone, I saw the water rise from my window.</p></div><div class="comment"><p>Thanks for the report.</p></div></section>
    <footer><p>Copyright Daily Post. All rights reserved.</p></footer></body>""",
    """<body><nav><a href="/">Home</a> <a href="/blog">Blog</a></nav><div class="ad"><p>Buy one lamp and get one free today.</p></div>
    <div class="content post" data-main="1"><h1>How to prune roses</h1><p>Cut above a bud that faces outward.</p><ul><li>Remove dead wood first.</li><li>Keep the blades clean.</li></ul>
    <blockquote>A rose forgives every cut but the one not made.</blockquote><p>Water the plant well in the week after pruning, and do not feed it before new leaves show.</p>
    <div class="advert" data-main="0">Garden tools at half price.</div><p>Repeat next spring.</p></div>
    <form class="newsletter"><label>Your address</label><input><p>Subscribe to our letter.</p></form>
    <div id="footer"><ul><li><a href="/i">Imprint</a></li><li><a href="/p">Privacy</a></li></ul></div></body>""",
    """<body><div class="banner promo">Sale ends on Sunday.</div><div id="nav" class="navigation"><ul><li><a href="/a">Start</a></li><li><a href="/b">Shop</a></li></ul></div>
    <article data-main="1"><h1>Notes on sourdough</h1><p>Flour, water, salt and time.</p><p>Fold the dough every half hour, then leave it in the cold overnight so that it gains flavour.</p>
    <table><tr><td>Flour</td><td>500 g</td></tr><tr><td>Water</td><td>350 g</td></tr></table><pre>450 F for 40 minutes</pre>
    <aside class="related" data-main="0"><h4>Related</h4><a href="/r">Rye bread for beginners</a></aside>
    <section class="comment-list" data-main="0"><h3>3 replies</h3><p>Mine came out flat, what did I do wrong?</p></section></article>
    <div class="widget sidebar"><p>Follow us</p><a href="/x">Feed</a></div><footer class="site-footer">Written with love in a small kitchen.</footer></body>""",
    """<body><header><h2>City Library</h2><form role="search"><input><button>Search</button></form></header>
    <div class="breadcrumb"><a href="/">Home</a> <a href="/e">Events</a></div><div class="alert notice">The lift is out of order.</div>
    <section class="article-body" data-main="1"><h1>Reading night</h1><p>Five authors read from new books on Friday.</p><p>Doors open at seven. Entry is free, and seats go to those who come first.</p><dl><dt>Where</dt><dd>Main hall</dd></dl></section>
    <div class="ads"><p>Rent a car from ten a day.</p></div><aside><p>Opening hours changed in May.</p></aside>
    <div id="disqus" class="comments"><p>Will there be a recording of the evening?</p></div><footer><p>Imprint</p><p>Contact the library by phone.</p></footer></body>""",
    """<body><nav><ul><li><a href="/1">One</a></li><li><a href="/2">Two</a></li></ul></nav><div class="ad">New phones are here. Order yours now.</div>
    <article data-main="1"><h1>Short note</h1><p>Done.</p><p>More will follow once the committee has met and the minutes have been approved by all members.</p></article>
    <div class="popup modal"><p>Sign up and save.</p></div><div class="cookie consent"><p>This site stores data on your device.</p></div><footer>Terms and conditions apply.</footer></body>""",
    """<body><div id="header"><a href="/">Forum</a></div><div class="wrapper"><div class="main" id="main" data-main="1"><h1>The long walk</h1>
    <div class="text"><p>We left before dawn and met nobody until noon.</p><p>The path climbs through pines and then over bare rock, where the wind takes every word away.</p></div>
    <figure><figcaption>The summit in fog.</figcaption></figure></div><div class="sidebar"><div class="widget"><h3>Archive</h3><ul><li><a href="/m">March</a></li></ul></div></div></div>
    <div class="sponsored"><p>Boots that last, from our partner.</p></div><div class="footer"><p>Powered by a small server.</p></div></body>""",
    """<body data-main="1"><p>A page can be nothing but text.</p><p>It then has neither menus nor frames, and every paragraph counts as part of what its author wanted to say.</p></body>""",
    """<body data-main="1"><h1>Old page</h1><p>Written by hand in an afternoon.</p><ul><li>It has a list.</li><li>And one more line</li></ul><p>Nothing has a name here.</p>
    <footer data-main="0">This page was last changed in spring.</footer></body>""",
    """<body><header>The weather stays fine until Sunday.</header><nav>Go to the start. Go to the end.</nav>
    <article data-main="1"><h1>A quiet harbour</h1><ol><li>Boats leave at six.</li><li>They return at noon</li></ol><p>Gulls follow them home</p></article>
    <aside>Tickets are sold at the pier, from nine to five on all days but Monday.</aside>
    <form>Tell us what you think of this page.</form><footer>&copy; harbour.example &middot; All rights are with the town, which runs this page.</footer></body>""",
    """<body data-main="1"><p>The ferry was late again.</p></body>""",
    """<body data-main="1"><h1>Minutes</h1><p>All were present.</p><p>The budget was passed without a vote against it, and the chair thanked everyone for coming.</p></body>""",
    """<body data-main="1"><p>First we packed the books</p><p>Then the plates, each in its own sheet of newspaper.</p></body>""",
    """<body><div data-main="1"><h1>Plain page</h1><p>Two boxes and no names.</p><p>The first box holds the story, which goes on for a while and ends with a full stop.</p></div>
    <div><a href="/a">Next</a> <a href="/b">Previous</a></div></body>""",
    """<body><div id="gdpr" class="gdpr-overlay consent-banner"><p>Your privacy matters to us. Choose which partners may store data.</p><a href="/pr">Settings</a></div>
    <div class="topbar login-bar"><a href="/l">Log in</a></div><article class="entry" data-main="1"><h1>A map of the old mines</h1><p>The first shaft was sunk in 1780.</p>
    <p>Two more followed, and by the end of the century half the valley worked below ground.</p><div class="signup-box subscribe-box" data-main="0"><p>Get our best stories by mail every week.</p></div>
    <p>The last miner left in spring.</p><div class="author-bio byline-box" data-main="0"><p>She writes about the north.</p></div></article>
    <div class="recommended more-stories"><h3>You may also like</h3><a href="/c">The copper road</a></div><div class="copyright legal">All rights reserved.</div></body>""",
    """<body><div class="notification toast"><p>You have one new message.</p></div><div class="toolbar toc"><a href="#a">Part one</a></div>
    <div class="body story" data-main="1"><h1>How the clock was mended</h1><p>Nobody had heard it strike for years.</p><p>A retired teacher took it apart on her kitchen table and found a single broken tooth.</p>
    <div class="promo-box sponsor" data-main="0"><p>Watches from nine ninety nine.</p></div><div class="social share-buttons" data-main="0"><p>Tell your friends.</p></div></div>
    <div class="signup register"><p>Create an account to read more.</p></div><div class="overlay paywall"><p>You have read your last free story.</p></div>
    <div class="responses discussion replies"><p>My grandfather wound it every Sunday.</p></div><div class="pagination pager"><a href="/2">Older</a></div></body>""",
    """<body><div class="warning announcement"><p>Our office is closed on Monday.</p></div><div class="post-content" data-main="1"><h2>Soup for ten</h2><p>Start with the onions.</p><p>Let them take colour slowly, and do not leave the pot alone.</p></div>
    <div class="newsletter-signup mailing"><p>One recipe a week, no spam.</p></div><div class="gdpr privacy-notice"><p>By staying here you accept our terms.</p></div>
    <div class="outbrain taboola sponsored-links"><p>Ten kitchens you must see.</p></div><div class="bottom credits"><p>Photos by the author.</p></div></body>""",
]
